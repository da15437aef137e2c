SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, payment_type, count(*) AS total,
       count(*) FILTER (status IN ('failed', 'rejected', 'error')) AS errors,
       100 * errors / total AS error_rate_pct,
       if(5 * errors > total, 'active', 'ok') AS alert_state
FROM payments
WHERE ts IS NOT NULL AND payment_type IS NOT NULL
GROUP BY window_start, payment_type
