SELECT profile_id, user_id, kyc.status, contact.address.country
FROM customer_profiles
