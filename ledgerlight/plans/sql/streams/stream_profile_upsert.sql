WITH latest AS (
    SELECT *, kyc.status, contact.phone
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, profile_id DESC) = 1
)
SELECT user_id, profile_id, updated_at, marketing_consent,
       redact(segment).text AS segment, redact(status).text AS kyc_status,
       redact(ssn).text AS ssn, redact(phone).text AS phone
FROM latest
