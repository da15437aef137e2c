SELECT payment_id, currency, amount, receiver_country
FROM payments
WHERE currency IN ('EUR', 'USD', 'GBP')
  AND list_has_any(tags, ['manual_review', 'high_risk'])
  AND amount > 100 AND amount <= 50000
  AND receiver_country IS DISTINCT FROM 'NL'
  AND NOT list_contains(tags, 'test')
