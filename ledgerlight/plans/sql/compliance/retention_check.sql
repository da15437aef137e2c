WITH records (source_table, record_id, ts) AS (
    SELECT 'payments', payment_id, ts FROM payments
    UNION SELECT 'audit_events', event_id, ts FROM audit_events
    UNION SELECT 'app_logs', log_id, ts FROM app_logs
)
SELECT source_table, count(record_id) AS total,
       count(*) FILTER (ts < TIMESTAMPTZ '2023-01-31 00:00:00+00') AS past_retention,
       count(*) FILTER (ts < TIMESTAMPTZ '2023-10-31 00:00:00+00') - past_retention AS archived,
       count(*) FILTER (ts BETWEEN TIMESTAMPTZ '2023-10-31 00:00:00+00'
                               AND TIMESTAMPTZ '2024-01-31 00:00:00+00') AS recent,
       count(*) FILTER (ts > TIMESTAMPTZ '2024-01-31 00:00:00+00') AS future_dated,
       total - count(ts) AS undated, min(ts) AS oldest_ts,
       coalesce(min(ts) <= TIMESTAMPTZ '2023-11-02 00:00:00+00', false) AS covers_audit_period
FROM (SELECT unnest(['payments', 'audit_events', 'app_logs']) AS source_table)
LEFT JOIN records USING (source_table)
GROUP BY source_table
