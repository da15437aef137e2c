SELECT grouping(action) = 1 AS is_total, action, count(DISTINCT event_id) AS events,
       count(DISTINCT user_id) AS unique_users, min(ts) AS first_event, max(ts) AS last_event
FROM audit_events
WHERE ts BETWEEN TIMESTAMPTZ '2023-11-02 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
GROUP BY ROLLUP (action)
