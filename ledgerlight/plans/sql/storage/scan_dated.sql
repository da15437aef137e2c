SELECT timezone('UTC', ts)::DATE AS day, payment_id, ts, status, currency, amount
FROM payments
WHERE ts BETWEEN TIMESTAMPTZ '2024-01-08 06:30:00+00' AND TIMESTAMPTZ '2024-01-14 18:00:00+00'
