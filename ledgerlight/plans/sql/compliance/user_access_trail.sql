SELECT row_number() OVER (ORDER BY ts, event_id) AS position,
       event_id, ts, action, resource, outcome, count(*) OVER () AS total
FROM (SELECT DISTINCT * FROM audit_events)
WHERE user_id = 'USR-000000001' AND ts >= TIMESTAMPTZ '2023-11-02 00:00:00+00'
QUALIFY position <= 100
