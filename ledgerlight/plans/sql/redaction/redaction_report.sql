WITH texts (source_table, field, content) AS (
    SELECT 'payments', 'iban', iban FROM payments
    UNION ALL SELECT 'payments', 'card.pan', card.pan FROM payments
    UNION ALL SELECT 'payments', 'memo', memo FROM payments
    UNION ALL SELECT 'payments', 'error_message', error_message FROM payments
    UNION ALL SELECT 'app_logs', 'message', message FROM app_logs
    UNION ALL SELECT 'app_logs', 'context', context FROM app_logs
    UNION ALL SELECT 'case_notes', 'body', body FROM case_notes
    UNION ALL SELECT 'payments', unnest(['iban', 'card.pan', 'memo', 'error_message']), NULL
    UNION ALL SELECT 'app_logs', unnest(['message', 'context']), NULL
    UNION ALL SELECT 'case_notes', 'body', NULL
), totals AS (
    SELECT source_table, field, count(content) AS rows_scanned,
           count(*) FILTER (len(found) > 0) AS rows_affected, flatten(list(found)) AS kinds
    FROM (SELECT *, redact(content).found AS found FROM texts)
    GROUP BY source_table, field
)
SELECT source_table, field, rows_scanned, rows_affected, len(kinds) AS redaction_count,
       len([kind FOR kind IN kinds IF kind = 'credit_card']) AS credit_card,
       len([kind FOR kind IN kinds IF kind = 'iban']) AS iban,
       len([kind FOR kind IN kinds IF kind = 'ssn']) AS ssn,
       len([kind FOR kind IN kinds IF kind = 'email']) AS email,
       len([kind FOR kind IN kinds IF kind = 'phone']) AS phone,
       coalesce(array_to_string(list_sort(list_distinct(kinds)), ','), '') AS redacted_types
FROM totals
