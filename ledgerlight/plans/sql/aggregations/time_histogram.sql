SELECT time_bucket(INTERVAL 1 HOUR, ts) AS bucket, log_level, count(DISTINCT log_id) AS doc_count
FROM app_logs
WHERE ts IS NOT NULL AND log_level IS NOT NULL
GROUP BY bucket, log_level
