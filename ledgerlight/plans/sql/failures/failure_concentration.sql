WITH failed AS (
    SELECT DISTINCT payment_id, error_code, payment_type, currency,
           sender_country || '->' || receiver_country AS corridor
    FROM payments
    WHERE status IN ('failed', 'rejected', 'error')
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
SELECT dimension, value,
       row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value) AS position,
       count(*) AS failures, 100 * count(*) / (SELECT count(*) FROM failed) AS share_pct
FROM failed UNPIVOT (value FOR dimension IN (error_code, payment_type, currency, corridor))
GROUP BY dimension, value
QUALIFY position <= 10
