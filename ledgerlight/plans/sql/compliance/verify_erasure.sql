WITH records (source_table, user_id, record_id) AS (
    SELECT 'payments', user_id, payment_id FROM payments
    UNION SELECT 'audit_events', user_id, event_id FROM audit_events
    UNION SELECT 'app_logs', user_id, log_id FROM app_logs
    UNION SELECT 'apm_spans', user_id, span_id FROM apm_spans
    UNION SELECT 'customer_profiles', user_id, profile_id FROM customer_profiles
    UNION SELECT 'case_notes', user_id, note_id FROM case_notes
), checks AS (
    SELECT request_id, user_id, unnest([
        'payments', 'audit_events', 'app_logs', 'apm_spans', 'customer_profiles', 'case_notes'
    ]) AS source_table
    FROM privacy_requests
    WHERE kind = 'erasure' AND closed_at IS NOT NULL
)
SELECT request_id, user_id, source_table, count(record_id) AS remaining,
       max(remaining) OVER (PARTITION BY request_id) = 0 AS fully_erased
FROM checks
LEFT JOIN records USING (source_table, user_id)
GROUP BY request_id, user_id, source_table
