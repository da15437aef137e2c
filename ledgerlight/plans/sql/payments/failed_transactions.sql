SELECT DISTINCT payment_id, ts, amount, currency, error_code
FROM payments
WHERE status = 'failed' AND payment_type = 'SWIFT' AND ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00'
