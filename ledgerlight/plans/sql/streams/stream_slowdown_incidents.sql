-- In thousandths: ln(0.5 / 0.05) is 2303, ln(0.95 / 0.5) is 642, and ln(10000) is 3 times 3070.
WITH RECURSIVE intervals AS MATERIALIZED (
    SELECT dependency, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, count(*) AS total,
           count(*) FILTER (duration_ms >= 1000 OR is_error) AS degraded,
           least(greatest(2303 * degraded - 642 * (total - degraded), -3070), 3070) AS evidence,
           row_number() OVER (PARTITION BY dependency ORDER BY bucket) AS place
    FROM apm_spans
    WHERE dependency IS NOT NULL AND ts IS NOT NULL
    GROUP BY dependency, bucket
), walk (dependency, place, score, stretch) AS (
    SELECT DISTINCT dependency, 0::BIGINT, 0::BIGINT, 0 FROM intervals
    UNION ALL
    SELECT i.dependency, i.place, least(greatest(score + evidence, 0), 9210),
           stretch + (score = 0)::INTEGER
    FROM walk w
    JOIN intervals i ON i.dependency = w.dependency AND i.place = w.place + 1
), stretches AS (
    SELECT *, max(bucket) FILTER (score = 9210) OVER (PARTITION BY dependency, stretch) AS last_peak
    FROM walk
    JOIN intervals USING (dependency, place)
)
SELECT dependency, min(bucket) AS onset, min(bucket) FILTER (score = 9210) AS opened_at,
       if(min(score) = 0, min(bucket) FILTER (bucket > last_peak), NULL) AS ended,
       min(bucket) FILTER (score = 0) AS recovered_at,
       (sum(total) FILTER (bucket <= last_peak))::BIGINT AS calls,
       (sum(degraded) FILTER (bucket <= last_peak))::BIGINT AS degraded_calls
FROM stretches
WHERE last_peak IS NOT NULL
GROUP BY dependency, stretch
