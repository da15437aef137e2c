WITH booked AS (
    SELECT DISTINCT payment_id, sender_id, receiver_id, currency, amount,
           timezone('UTC', ts)::DATE AS day
    FROM payments
    WHERE status IN ('completed', 'settled')
      AND ts IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL
), flows AS (
    SELECT receiver_id AS account_id, currency, day, amount AS got, 0 AS paid FROM booked
    UNION ALL SELECT sender_id, currency, day, 0, amount FROM booked
)
SELECT account_id, currency, day,
       sum(got)::DECIMAL(28, 2) AS inflow, sum(paid)::DECIMAL(28, 2) AS outflow,
       sum(got - paid)::DECIMAL(28, 2) AS net_flow,
       (sum(net_flow) OVER (PARTITION BY account_id, currency ORDER BY day))::DECIMAL(28, 2)
           AS net_position
FROM flows
WHERE account_id IS NOT NULL
GROUP BY account_id, currency, day
