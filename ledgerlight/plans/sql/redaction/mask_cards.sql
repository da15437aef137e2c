SELECT payment_id, masked.text AS masked_text, coalesce(len(masked.found), 0) AS mask_count
FROM (SELECT payment_id, mask_cards(memo) AS masked FROM payments)
