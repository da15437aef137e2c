WITH failed AS (
    SELECT DISTINCT payment_id, status, time_bucket(INTERVAL 1 HOUR, ts) AS bucket
    FROM payments
    WHERE status IN ('failed', 'rejected', 'error')
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
SELECT 'status' AS dimension, status, NULL AS bucket, count(*) AS failures
FROM failed
GROUP BY status
UNION ALL
SELECT 'hour', NULL, bucket, count(*) FROM failed GROUP BY bucket
