WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY user_id, action ORDER BY ts, event_id) AS turn
    FROM (SELECT DISTINCT event_id, user_id, action, ts FROM audit_events)
    WHERE COLUMNS(*) IS NOT NULL
), entries AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT log_id, user_id, action, ts FROM app_logs)
    WHERE COLUMNS(*) IS NOT NULL
), choices AS MATERIALIZED (
    SELECT events.user_id, events.action, turn, event_id,
           list(log_id ORDER BY entries.ts, log_id) AS nearby
    FROM events LEFT JOIN entries
      ON entries.user_id = events.user_id AND entries.action = events.action
     AND abs(epoch_us(entries.ts) - epoch_us(events.ts)) <= 5000000
    GROUP BY ALL
), walk AS (
    SELECT user_id, action, turn, event_id, nearby[1] AS log_id, nearby[:1] AS taken
    FROM choices WHERE turn = 1
    UNION ALL
    SELECT choices.user_id, choices.action, choices.turn, choices.event_id,
           [id FOR id IN nearby IF NOT list_contains(taken, id)][1] AS free,
           list_append(taken, free)
    FROM walk JOIN choices
      ON choices.user_id = walk.user_id AND choices.action = walk.action
     AND choices.turn = walk.turn + 1
)
SELECT CASE WHEN log_id IS NULL THEN 'audit_only' WHEN event_id IS NULL THEN 'log_only'
            ELSE 'paired' END AS state,
       event_id, log_id, coalesce(events.user_id, entries.user_id) AS user_id,
       coalesce(events.action, entries.action) AS action,
       events.ts AS event_ts, entries.ts AS log_ts
FROM events JOIN walk USING (event_id) FULL JOIN entries USING (log_id)
