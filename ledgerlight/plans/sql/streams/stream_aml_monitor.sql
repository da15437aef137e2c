SELECT sender_id, currency, timezone('UTC', ts)::DATE AS day,
       count(*) FILTER (amount >= 100000) AS high_value,
       count(*) FILTER (amount < 10000) AS near_threshold,
       sum(amount)::DECIMAL(28, 2) AS flagged_amount
FROM (SELECT DISTINCT payment_id, sender_id, currency, ts, amount FROM payments)
WHERE sender_id IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
  AND (amount >= 100000 OR (amount >= 9000 AND amount < 10000))
GROUP BY sender_id, currency, day
HAVING high_value >= 1 OR near_threshold >= 2
