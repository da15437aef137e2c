SELECT row_number() OVER (ORDER BY count(DISTINCT event_id) DESC, user_id) AS position,
       user_id, count(DISTINCT event_id) AS events
FROM audit_events
WHERE user_id IS NOT NULL AND ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
GROUP BY user_id
QUALIFY position <= 20
