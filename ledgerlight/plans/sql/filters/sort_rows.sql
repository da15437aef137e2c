SELECT DISTINCT *
FROM alert_events
ORDER BY recovered_at DESC NULLS LAST, alert_id
