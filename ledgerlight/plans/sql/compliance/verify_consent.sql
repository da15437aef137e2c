WITH versions AS (
    SELECT user_id, updated_at, marketing_consent AS consent
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id, updated_at ORDER BY profile_id DESC) = 1
)
SELECT request_id, user_id,
       last(consent ORDER BY updated_at) FILTER (updated_at <= requested_at) AS consent_at_request,
       last(consent ORDER BY updated_at) FILTER (updated_at <= closed_at) AS consent_at_close,
       last(consent ORDER BY updated_at) AS consent_latest,
       CASE WHEN count(updated_at) = 0 THEN 'no_profile'
            WHEN closed_at IS NULL THEN 'open'
            WHEN consent_at_close THEN 'not_applied'
            WHEN bool_or(consent AND updated_at > closed_at) THEN 'reinstated'
            ELSE 'honoured' END AS verdict
FROM privacy_requests LEFT JOIN versions USING (user_id)
WHERE kind = 'consent_withdrawal'
GROUP BY request_id, user_id, closed_at
