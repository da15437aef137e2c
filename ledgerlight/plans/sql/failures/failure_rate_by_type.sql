SELECT payment_type, count(*) AS total,
       count(*) FILTER (status IN ('failed', 'rejected')) AS failures,
       100 * failures / total AS failure_rate_pct
FROM (SELECT DISTINCT payment_id, payment_type, status FROM payments)
WHERE payment_type IS NOT NULL
GROUP BY payment_type
ORDER BY total DESC, payment_type
LIMIT 10
