SELECT (3 - grouping(payment_type) - grouping(status))::INT AS depth,
       currency, payment_type, status, count(*) AS doc_count, count(amount) AS amount_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       avg(amount)::DOUBLE AS avg_amount, max(amount) AS max_amount
FROM (SELECT DISTINCT payment_id, currency, payment_type, status, amount FROM payments)
GROUP BY currency, ROLLUP (payment_type, status)
HAVING currency IS NOT NULL
   AND (depth < 2 OR payment_type IS NOT NULL)
   AND (depth < 3 OR status IS NOT NULL)
