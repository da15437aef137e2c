WITH records (source_table, user_id, record_id, record_ts) AS (
    SELECT 'payments', user_id, payment_id, ts FROM payments
    UNION SELECT 'audit_events', user_id, event_id, ts FROM audit_events
    UNION SELECT 'app_logs', user_id, log_id, ts FROM app_logs
    UNION SELECT 'apm_spans', user_id, span_id, ts FROM apm_spans
    UNION SELECT 'customer_profiles', user_id, profile_id, updated_at FROM customer_profiles
    UNION SELECT 'case_notes', user_id, note_id, ts FROM case_notes
)
SELECT request_id, user_id, source_table, record_id, record_ts
FROM privacy_requests
JOIN records USING (user_id)
WHERE kind = 'access'
