SELECT count(*) AS events,
       count(*) - count(user_id) AS missing_user_id,
       count(*) - count(session_id) AS missing_session_id,
       count(*) - count(source_ip) AS missing_source_ip,
       count(*) - count(outcome) AS missing_outcome,
       min(ts) AS first_event, max(ts) AS last_event
FROM (SELECT DISTINCT * FROM audit_events)
WHERE ts BETWEEN TIMESTAMPTZ '2023-11-02 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
