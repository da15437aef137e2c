SELECT resource, event_id, ts, user_id,
       row_number() OVER (PARTITION BY resource ORDER BY ts DESC NULLS LAST, event_id) AS position
FROM (SELECT DISTINCT * FROM audit_events)
WHERE outcome = 'denied' AND resource IS NOT NULL
QUALIFY position <= 3
