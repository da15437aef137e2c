WITH records AS (
    SELECT 'audit_only' AS side, event_id AS record_id, user_id, action, ts FROM audit_events
    UNION SELECT 'log_only', log_id, user_id, action, ts FROM app_logs
)
SELECT *
FROM records r
WHERE user_id IS NOT NULL AND action IS NOT NULL
  AND ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
  AND NOT EXISTS (
      SELECT 1 FROM records o
      WHERE o.side <> r.side AND o.user_id = r.user_id AND o.action = r.action
        AND abs(epoch_us(o.ts) - epoch_us(r.ts)) <= 5000000
  )
