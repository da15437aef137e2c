WITH series AS (
    SELECT dependency, time_bucket(INTERVAL 4 HOUR, ts) AS bucket, avg(duration_ms) AS ms,
           abs(ms - lag(ms) OVER (PARTITION BY dependency ORDER BY bucket)) AS change
    FROM apm_spans
    WHERE dependency IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY dependency, bucket
)
SELECT dependency, count(*) AS buckets,
       arg_min(ms, bucket) AS first_ms, arg_max(ms, bucket) AS last_ms,
       coalesce(sum(change), 0) AS variation_ms, coalesce(max(change), 0) AS largest_change_ms,
       CASE WHEN variation_ms = 0 THEN 'flat'
            WHEN largest_change_ms >= variation_ms / 2 THEN 'step'
            WHEN abs(last_ms - first_ms) >= variation_ms / 2 THEN 'gradual'
            ELSE 'oscillating' END AS trend
FROM series
GROUP BY dependency
