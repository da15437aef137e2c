WITH period AS (
    SELECT DISTINCT *
    FROM audit_events
    WHERE ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), scope AS (
    SELECT *, EXISTS (
        SELECT 1 FROM app_logs l
        WHERE l.user_id = e.user_id AND l.action = e.action
          AND abs(epoch_us(l.ts) - epoch_us(e.ts)) <= 5000000
    ) AS logged
    FROM period e
    WHERE starts_with(resource, 'cardholder')
)
SELECT grouping(action) = 1 AS is_total, action,
       count(*) AS events, count(DISTINCT user_id) AS unique_users,
       min(ts) AS first_event, max(ts) AS last_event,
       count(*) - count(user_id) AS missing_user_id,
       count(*) - count(session_id) AS missing_session_id,
       count(*) - count(source_ip) AS missing_source_ip,
       count(*) - count(outcome) AS missing_outcome,
       count(*) FILTER (NOT logged) AS uncorroborated,
       (SELECT count(*) FROM period) AS period_events,
       (SELECT 720 - count(DISTINCT time_bucket(INTERVAL 1 HOUR, ts)) FROM period
        WHERE ts < TIMESTAMPTZ '2024-01-31 00:00:00+00') AS gap_hours
FROM scope
GROUP BY ROLLUP (action)
