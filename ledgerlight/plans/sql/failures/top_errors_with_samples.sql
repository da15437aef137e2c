WITH declined AS (
    SELECT DISTINCT payment_id, ts, payment_type, error_code, error_message
    FROM payments
    WHERE status IN ('failed', 'rejected') AND error_code IS NOT NULL
), codes AS (
    SELECT error_code, row_number() OVER (ORDER BY count(*) DESC, error_code) AS position,
           count(*) AS failures
    FROM declined
    GROUP BY error_code
    QUALIFY position <= 10
), samples AS (
    SELECT *,
           row_number() OVER (PARTITION BY error_code ORDER BY ts DESC NULLS LAST, payment_id) AS n
    FROM declined
    QUALIFY n <= 3
)
SELECT error_code, n::INT AS sample_no, position, failures, payment_id, ts, payment_type,
       redact(error_message).text AS error_message
FROM samples
JOIN codes USING (error_code)
