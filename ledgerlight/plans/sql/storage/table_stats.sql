SELECT index_name, starts_with(index_name, '.') AS hidden, count(*) AS doc_count
FROM app_logs
GROUP BY index_name
