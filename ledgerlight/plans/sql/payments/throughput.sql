WITH counted AS (
    SELECT payment_type, time_bucket(INTERVAL 1 HOUR, ts) AS bucket, count(DISTINCT payment_id) AS n
    FROM payments
    WHERE payment_type IS NOT NULL
      AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY payment_type, bucket
), hours AS (
    SELECT payment_type,
           TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_hours(unnest(range(720))) AS bucket
    FROM (SELECT DISTINCT payment_type FROM counted)
)
SELECT payment_type, bucket, coalesce(n, 0) AS tx_count, tx_count / 60 AS per_minute
FROM hours
LEFT JOIN counted USING (payment_type, bucket)
