WITH recent AS (
    SELECT DISTINCT payment_id, ts, payment_type, status, error_code, currency, processing_time_ms,
           sender_country || '->' || receiver_country AS corridor,
           time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
           status IN ('failed', 'rejected', 'error') AS failed
    FROM payments
    WHERE ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), failures AS (
    SELECT * FROM recent WHERE failed
)
SELECT payment_type, count(*) AS total, count(*) FILTER (failed) AS failures,
       100 * count(*) FILTER (failed) / count(*) AS failure_rate_pct,
       (SELECT error_code FROM failures f
        WHERE f.payment_type = r.payment_type AND error_code IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_error_code,
       (SELECT currency FROM failures f
        WHERE f.payment_type = r.payment_type AND currency IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_currency,
       (SELECT corridor FROM failures f
        WHERE f.payment_type = r.payment_type AND corridor IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_corridor,
       min(ts) FILTER (failed) AS first_failure_at,
       max(ts) FILTER (failed) AS last_failure_at,
       (SELECT bucket FROM failures f
        WHERE f.payment_type = r.payment_type
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS peak_bucket,
       last_failure_at >= TIMESTAMPTZ '2024-01-30 23:55:00+00' AS ongoing,
       avg(processing_time_ms) FILTER (failed) AS failed_avg_ms,
       avg(processing_time_ms) FILTER (status = 'completed') AS completed_avg_ms
FROM recent r
WHERE payment_type IS NOT NULL
GROUP BY payment_type
HAVING bool_or(failed)
