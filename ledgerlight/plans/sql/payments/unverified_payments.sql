WITH latest AS (
    SELECT user_id, kyc.status AS kyc_status, kyc.verified_at
    FROM customer_profiles
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, profile_id DESC) = 1
)
SELECT user_id, kyc_status, currency, count(*) AS tx_count,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount, max(ts) AS last_ts
FROM (SELECT DISTINCT payment_id, user_id, ts, status, currency, amount FROM payments)
LEFT JOIN latest USING (user_id)
WHERE status = 'completed' AND user_id IS NOT NULL AND (verified_at IS NULL OR ts < verified_at)
GROUP BY user_id, kyc_status, currency
