WITH marked AS (
    SELECT *, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id ORDER BY ts, event_id)
               <= 1800000000) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM audit_events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *,
           (sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id))::BIGINT AS session_no
    FROM marked
)
SELECT user_id, session_no, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS events,
       count(*) FILTER (outcome = 'denied') AS denied,
       first(action ORDER BY ts, event_id) AS first_action,
       last(action ORDER BY ts, event_id) AS last_action,
       count(DISTINCT resource) AS resources, count(DISTINCT source_ip) AS source_ips,
       count(DISTINCT session_id) AS session_ids
FROM numbered
GROUP BY user_id, session_no
