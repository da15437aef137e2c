SELECT profile_id, user_id, updated_at
FROM customer_profiles
WHERE list_count([account.card_number FOR account IN accounts]) > 0
