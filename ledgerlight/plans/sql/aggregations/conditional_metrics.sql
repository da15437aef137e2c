SELECT currency, count(*) AS doc_count,
       count(*) FILTER (status IN ('failed', 'rejected')) AS declined,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(amount) FILTER (status IN ('failed', 'rejected')), 0)::DECIMAL(28, 2)
           AS declined_amount
FROM (SELECT DISTINCT payment_id, currency, status, amount FROM payments)
WHERE currency IS NOT NULL
GROUP BY currency
