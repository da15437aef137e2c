SELECT payment_type, timezone('UTC', completed_at)::DATE AS day,
       count(*) FILTER (took >= 0) AS settled,
       count(*) FILTER (took IS NULL) AS unsettled,
       count(*) FILTER (took < 0) AS out_of_order,
       avg(took) FILTER (took >= 0) AS avg_seconds,
       max(took) FILTER (took >= 0) AS max_seconds
FROM (
    SELECT DISTINCT payment_id, payment_type, completed_at,
           (epoch_us(settled_at) - epoch_us(completed_at)) / 1e6 AS took
    FROM payments
)
WHERE payment_type IN ('SWIFT', 'SEPA') AND completed_at IS NOT NULL
GROUP BY payment_type, day
