SELECT index_name AS source_index, log_id, ts, service, log_level
FROM app_logs
WHERE (index_name LIKE 'logs-gateway-%' OR index_name LIKE '%-2024.01.2%')
  AND (index_name LIKE 'logs-%' OR index_name LIKE 'transactions-%')
