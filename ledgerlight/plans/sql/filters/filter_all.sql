SELECT event_id, ts, user_id, resource
FROM audit_events
WHERE action = 'export' AND outcome = 'success' AND starts_with(resource, 'cardholder')
