WITH daily AS (
    SELECT user_id, timezone('UTC', ts)::DATE AS day, count(*) AS events,
           count(*) FILTER (outcome = 'denied') AS denied,
           count(*) FILTER (action = 'export') AS exports
    FROM (SELECT DISTINCT * FROM audit_events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, day
), compared AS (
    SELECT *, (SELECT max(events) FROM daily p
               WHERE p.user_id = d.user_id AND p.day < d.day) AS earlier_peak
    FROM daily d
)
SELECT * FROM compared WHERE events >= 3 * earlier_peak
