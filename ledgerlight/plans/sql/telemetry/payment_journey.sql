WITH mentions (payment_id, rank, source, record_id, ts, service, is_error) AS (
    SELECT payment_id, 2, 'log', log_id, ts, service, log_level = 'ERROR' FROM app_logs
    UNION SELECT payment_id, 3, 'span', span_id, ts, service, is_error FROM apm_spans
), records AS (
    SELECT * FROM mentions WHERE payment_id IS NOT NULL
    UNION
    SELECT payment_id, 1, 'payment', payment_id, ts, NULL, status IN ('failed', 'rejected', 'error')
    FROM payments
    WHERE payment_id IN (SELECT payment_id FROM mentions)
)
SELECT payment_id,
       row_number() OVER (PARTITION BY payment_id ORDER BY ts NULLS LAST, rank, record_id) AS step,
       source, record_id, ts, service, coalesce(is_error, false) AS is_error
FROM records
