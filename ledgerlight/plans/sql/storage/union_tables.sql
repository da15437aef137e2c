SELECT source_table, ts, user_id, service, action, resource, duration_ms
FROM (
    SELECT 'audit_events' AS source_table, * FROM audit_events
    UNION ALL BY NAME SELECT 'app_logs' AS source_table, * FROM app_logs
    UNION ALL BY NAME SELECT 'apm_spans' AS source_table, * FROM apm_spans
)
WHERE ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
