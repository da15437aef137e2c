WITH hours AS (
    SELECT payment_type, time_bucket(INTERVAL 1 HOUR, ts) AS changed_at,
           if(5 * count(*) FILTER (status IN ('failed', 'rejected', 'error')) > count(*),
              'active', 'ok') AS state
    FROM payments
    WHERE ts IS NOT NULL AND payment_type IS NOT NULL
    GROUP BY payment_type, changed_at
), silences AS (
    SELECT payment_type, changed_at + INTERVAL 1 HOUR AS changed_at
    FROM hours WHERE changed_at < (SELECT max(changed_at) FROM hours)
    EXCEPT
    SELECT payment_type, changed_at FROM hours
), timeline AS (
    SELECT *, lag(state) OVER own AS previous_state,
           lag(nullif(state, 'silent'), 1, 'ok' IGNORE NULLS) OVER own = 'active' AS is_open
    FROM (FROM hours UNION ALL SELECT *, 'silent' FROM silences)
    WINDOW own AS (PARTITION BY payment_type ORDER BY changed_at)
)
SELECT payment_type, changed_at, state, previous_state,
       lead(changed_at) OVER (PARTITION BY payment_type ORDER BY changed_at) AS held_until,
       CASE WHEN state = 'active' AND NOT is_open THEN 'opened'
            WHEN state = 'ok' AND is_open THEN 'recovered' END AS alert_event
FROM timeline
WHERE state IS DISTINCT FROM previous_state
