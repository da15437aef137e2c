SELECT event_id, ts, user_id, action, resource
FROM audit_events
WHERE outcome = 'denied'
