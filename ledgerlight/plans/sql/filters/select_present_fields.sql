SELECT payment_id, amount, card.card_type, card.merchant_category_code, card.terminal_id
FROM payments
WHERE card.terminal_id IS NOT NULL AND list_count(tags) > 0
