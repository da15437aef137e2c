WITH signals(number, name) AS (
    VALUES (1, 'slow_spans'), (2, 'log_errors'), (3, 'log_warnings'), (4, 'failed_payments')
), records(number, ts) AS (
    SELECT 1, ts FROM apm_spans WHERE duration_ms >= 1000
    UNION ALL SELECT 2, ts FROM app_logs WHERE log_level = 'ERROR'
    UNION ALL SELECT 3, ts FROM app_logs WHERE log_level = 'WARN'
    UNION ALL
    SELECT 4, min(ts) FROM payments
    WHERE status IN ('failed', 'rejected', 'error') GROUP BY payment_id
), series AS (
    SELECT signals.number, name, t, count(ts) AS n
    FROM signals CROSS JOIN range(1440) minutes(t)
    LEFT JOIN records ON records.number = signals.number
     AND epoch_us(ts) // 60000000 = epoch_us(TIMESTAMPTZ '2024-01-30 00:00:00+00') // 60000000 + t
    GROUP BY ALL
), shifts AS (
    SELECT a.name AS signal_a, b.name AS signal_b, shift::INT AS lag_minutes,
           if(min(a.n) < max(a.n) AND min(b.n) < max(b.n), corr(a.n, b.n), NULL) AS correlation
    FROM series a CROSS JOIN range(-30, 31) lags(shift)
    JOIN series b ON b.t = a.t + shift AND a.number < b.number
    GROUP BY signal_a, signal_b, shift
), ranked AS (
    SELECT *, correlation IS NOT NULL AND row_number() OVER (
               PARTITION BY signal_a, signal_b
               ORDER BY round(correlation, 9) DESC NULLS LAST, abs(lag_minutes), lag_minutes DESC
           ) = 1 AS is_best
    FROM shifts
)
SELECT *, if(is_best AND lag_minutes <> 0, if(lag_minutes > 0, signal_a, signal_b), NULL) AS leader
FROM ranked
