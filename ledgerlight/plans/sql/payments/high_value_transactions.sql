SELECT row_number() OVER (ORDER BY amount DESC, payment_id) AS position, *
FROM (SELECT DISTINCT payment_id, ts, amount, currency, sender_id, receiver_id FROM payments)
WHERE amount >= 100000 AND ts >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
