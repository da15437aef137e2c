SELECT DISTINCT payment_id, ts,
       CASE WHEN sender_id = receiver_id THEN 'both'
            WHEN sender_id = 'ACCT-0000000010' THEN 'sent' ELSE 'received' END AS direction,
       sender_id, receiver_id, amount, currency
FROM payments
WHERE 'ACCT-0000000010' IN (sender_id, receiver_id) AND ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
