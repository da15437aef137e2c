SELECT payment_id, ts, status, amount, currency
FROM payments
WHERE status IN ('reversed', 'returned', 'cancelled')
