WITH signals (signal, ts) AS (
    SELECT 'slow', ts FROM apm_spans WHERE duration_ms >= 1000
    UNION ALL SELECT log_level, ts FROM app_logs WHERE log_level IN ('ERROR', 'WARN')
    UNION ALL SELECT 'payment', min(ts) FROM payments
              WHERE status IN ('failed', 'rejected', 'error') GROUP BY payment_id
)
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS bucket,
       count(*) FILTER (signal = 'slow') AS slow_spans,
       count(*) FILTER (signal = 'ERROR') AS log_errors,
       count(*) FILTER (signal = 'WARN') AS log_warnings,
       count(*) FILTER (signal = 'payment') AS failed_payments
FROM signals
WHERE ts IS NOT NULL
GROUP BY bucket
