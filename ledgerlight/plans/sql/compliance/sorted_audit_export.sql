SELECT row_number() OVER (ORDER BY user_id NULLS LAST, ts DESC NULLS LAST, event_id) AS position,
       event_id, user_id, ts, action, resource
FROM (SELECT DISTINCT * FROM audit_events)
