WITH events AS (
    SELECT DISTINCT event_id, user_id, action, ts
    FROM audit_events
    WHERE starts_with(resource, 'cardholder')
      AND ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), witnessed AS (
    SELECT *,
           (SELECT min(log_id) FROM app_logs entry
            WHERE entry.user_id = events.user_id AND entry.action = events.action
              AND abs(epoch_us(entry.ts) - epoch_us(events.ts)) <= 5000000) AS log_id,
           (SELECT min(span_id) FROM apm_spans span
            WHERE span.user_id = events.user_id
              AND epoch_us(events.ts) - epoch_us(span.ts)
                  BETWEEN -5000000 AND 1000 * greatest(duration_ms, 0) + 5000000) AS span_id
    FROM events
)
SELECT witnessed.*,
       CASE WHEN log_id IS NOT NULL THEN 'confirmed'
            WHEN ts BETWEEN logs.oldest AND logs.newest THEN 'missing'
            ELSE 'not_covered' END AS log_state,
       CASE WHEN span_id IS NOT NULL THEN 'confirmed'
            WHEN ts BETWEEN spans.oldest AND spans.newest THEN 'missing'
            ELSE 'not_covered' END AS trace_state,
       CASE WHEN 'confirmed' IN (log_state, trace_state) THEN 'corroborated'
            WHEN 'missing' IN (log_state, trace_state) THEN 'uncorroborated'
            ELSE 'unverifiable' END AS verdict
FROM witnessed,
     (SELECT min(ts) AS oldest, max(ts) AS newest FROM app_logs) logs,
     (SELECT min(ts) AS oldest, max(ts) AS newest FROM apm_spans) spans
