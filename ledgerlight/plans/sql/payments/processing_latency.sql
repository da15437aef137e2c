SELECT payment_type, count(*) AS measured, avg(ms) AS avg_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM (
    SELECT DISTINCT payment_id, payment_type,
           coalesce(processing_time_ms, (epoch_us(completed_at) - epoch_us(initiated_at)) / 1000)
               AS ms
    FROM payments
)
WHERE payment_type IS NOT NULL AND ms >= 0
GROUP BY payment_type
