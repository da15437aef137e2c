SELECT status, currency, status IN ('pending', 'processing') AS in_flight, count(*) AS tx_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT payment_id, status, currency, amount FROM payments)
WHERE status IS NOT NULL AND currency IS NOT NULL
GROUP BY status, currency
