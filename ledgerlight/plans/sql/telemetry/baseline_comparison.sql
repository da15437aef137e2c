SELECT service,
       avg(duration_ms) FILTER (NOT late) AS baseline_avg_ms,
       avg(duration_ms) FILTER (late) AS current_avg_ms,
       quantile_cont(duration_ms, 0.95) FILTER (NOT late) AS baseline_p95_ms,
       quantile_cont(duration_ms, 0.95) FILTER (late) AS current_p95_ms,
       count(*) FILTER (NOT late) / 1440 AS baseline_per_minute,
       count(*) FILTER (late) / 1440 AS current_per_minute,
       avg(if(is_error, 100, 0)) FILTER (NOT late) AS baseline_error_pct,
       avg(if(is_error, 100, 0)) FILTER (late) AS current_error_pct,
       current_avg_ms / nullif(baseline_avg_ms, 0) AS latency_ratio,
       current_per_minute / nullif(baseline_per_minute, 0) AS throughput_ratio,
       current_error_pct / nullif(baseline_error_pct, 0) AS error_ratio
FROM (SELECT *, ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AS late FROM apm_spans)
WHERE ts BETWEEN TIMESTAMPTZ '2024-01-29 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY service
