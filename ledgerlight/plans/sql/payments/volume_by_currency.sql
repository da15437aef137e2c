SELECT currency, count(*) AS tx_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       avg(amount)::DOUBLE AS avg_amount
FROM (SELECT DISTINCT payment_id, ts, currency, amount FROM payments)
WHERE currency IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY currency
ORDER BY tx_count DESC, currency
LIMIT 20
