SELECT dependency, rank() OVER (ORDER BY slow_ms DESC) AS position,
       calls, slow_calls, slow_ms, max_ms
FROM (
    SELECT dependency, count(*) AS calls, count(*) FILTER (duration_ms >= 1000) AS slow_calls,
           sum(if(duration_ms >= 1000, duration_ms, 0))::BIGINT AS slow_ms,
           max(duration_ms) AS max_ms
    FROM apm_spans
    WHERE dependency IS NOT NULL
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 18:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY dependency
)
