SELECT time_bucket(INTERVAL 1 HOUR, ts) AS bucket, count(*) AS total,
       count(*) FILTER (status IN ('failed', 'rejected', 'error')) AS errors,
       100 * errors / total AS error_rate_pct
FROM (SELECT DISTINCT payment_id, ts, status FROM payments)
WHERE ts IS NOT NULL
GROUP BY bucket
