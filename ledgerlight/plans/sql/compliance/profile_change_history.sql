WITH versions AS (
    SELECT * FROM customer_profiles
    QUALIFY profile_id = max(profile_id) OVER (PARTITION BY user_id, updated_at)
), fields AS (
    SELECT user_id, updated_at AS valid_from, profile_id,
           unnest(['segment', 'marketing_consent', 'ssn', 'kyc.status', 'contact.phone',
                   'contact.address.country']) AS field,
           unnest([segment, marketing_consent::VARCHAR, ssn, kyc.status, contact.phone,
                   contact.address.country]) AS raw
    FROM versions
), changes AS (
    SELECT * FROM fields
    WINDOW history AS (PARTITION BY user_id, field ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR raw IS DISTINCT FROM lag(raw) OVER history
), masked AS (
    SELECT *, redact(raw) AS safe FROM changes
)
SELECT user_id, field, valid_from, lead(valid_from) OVER history AS valid_to, profile_id,
       safe.text AS value, lag(safe.text) OVER history AS previous_value
FROM masked
WINDOW history AS (PARTITION BY user_id, field ORDER BY valid_from)
