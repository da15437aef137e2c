WITH users AS (
    SELECT user_id, bool_or(duration_ms >= 1000 OR is_error) AS affected
    FROM apm_spans
    WHERE user_id IS NOT NULL
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 18:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY user_id
), latest AS (
    SELECT user_id, segment
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, profile_id DESC) = 1
)
SELECT coalesce(segment, 'unknown') AS segment, count(*) AS active_users,
       count(*) FILTER (affected) AS affected_users,
       100 * affected_users / active_users AS affected_pct
FROM users
LEFT JOIN latest USING (user_id)
GROUP BY 1
