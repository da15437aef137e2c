SELECT dependency, count(*) AS calls, avg(duration_ms) AS avg_ms,
       quantile_cont(duration_ms, 0.5) AS p50_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms,
       quantile_cont(duration_ms, 0.99) AS p99_ms,
       max(duration_ms)::DOUBLE AS max_ms
FROM apm_spans
WHERE dependency IS NOT NULL AND duration_ms IS NOT NULL
GROUP BY dependency
