WITH spans AS (
    SELECT * FROM apm_spans
    WHERE ts BETWEEN TIMESTAMPTZ '2024-01-30 18:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), latest AS (
    SELECT user_id, segment
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, profile_id DESC) = 1
), facts AS (
    SELECT trace_id, 'service' AS dimension, service AS value FROM spans
    UNION
    SELECT trace_id, 'payment_type', payment_type
    FROM spans JOIN payments USING (payment_id) WHERE payment_type IS NOT NULL
    UNION
    SELECT trace_id, 'segment', coalesce(segment, 'unknown')
    FROM spans LEFT JOIN latest USING (user_id) WHERE user_id IS NOT NULL
), hits AS (
    SELECT DISTINCT trace_id, dependency FROM spans
    WHERE dependency IS NOT NULL AND duration_ms >= 1000
), logged AS (
    SELECT DISTINCT trace_id, log_id FROM spans JOIN app_logs USING (payment_id)
    WHERE log_level = 'ERROR'
)
SELECT dependency, dimension, value, traces, count(DISTINCT trace_id) AS hit_traces,
       100 * hit_traces / traces AS hit_pct,
       count(DISTINCT trace_id) FILTER (trace_id IN (SELECT trace_id FROM spans WHERE is_error))
           AS error_traces,
       count(DISTINCT log_id) AS log_errors
FROM (SELECT *, count(*) OVER (PARTITION BY dimension, value) AS traces FROM facts)
JOIN hits USING (trace_id)
LEFT JOIN logged USING (trace_id)
GROUP BY dependency, dimension, value, traces
