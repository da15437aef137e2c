WITH latest AS (
    SELECT user_id, kyc.started_at, kyc.documents_at, kyc.verified_at
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, profile_id DESC) = 1
), stages AS (
    SELECT started_at, documents_at >= started_at AS has_documents,
           has_documents AND verified_at >= documents_at AS is_verified,
           EXISTS (SELECT 1 FROM payments p
                   WHERE p.user_id = l.user_id AND status = 'completed'
                     AND ts >= verified_at) AS paid
    FROM latest l
    WHERE started_at IS NOT NULL
)
SELECT date_trunc('month', timezone('UTC', started_at))::DATE AS start_month, count(*) AS started,
       count(*) FILTER (has_documents) AS documented, count(*) FILTER (is_verified) AS verified,
       count(*) FILTER (is_verified AND paid) AS paying
FROM stages
GROUP BY start_month
