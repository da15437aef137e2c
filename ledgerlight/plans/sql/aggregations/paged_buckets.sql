SELECT sender_id, currency,
       (row_number() OVER keys - 1) // 1000 + 1 AS page,
       (row_number() OVER keys - 1) % 1000 + 1 AS position,
       count(*) AS doc_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT DISTINCT payment_id, sender_id, currency, amount FROM payments)
WHERE sender_id IS NOT NULL AND currency IS NOT NULL
GROUP BY sender_id, currency
WINDOW keys AS (ORDER BY sender_id, currency)
