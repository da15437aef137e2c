SELECT window_start, dependency, count(*) AS calls,
       count(*) FILTER (duration_ms >= 1000) AS slow_calls,
       avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(unnest([0, 5, 10])) AS window_start, *
    FROM apm_spans
    WHERE dependency IS NOT NULL AND duration_ms IS NOT NULL
)
GROUP BY window_start, dependency
