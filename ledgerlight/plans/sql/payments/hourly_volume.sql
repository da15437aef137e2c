SELECT time_bucket(INTERVAL 1 HOUR, ts) AS bucket, currency, count(*) AS tx_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT payment_id, ts, currency, amount FROM payments)
WHERE currency IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY bucket, currency
