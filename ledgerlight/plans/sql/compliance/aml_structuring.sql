SELECT sender_id, currency, date_trunc('week', timezone('UTC', ts))::DATE AS week_start,
       count(*) AS tx_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT payment_id, sender_id, currency, ts, amount FROM payments)
WHERE amount >= 9000 AND amount < 10000
  AND sender_id IS NOT NULL AND currency IS NOT NULL AND ts IS NOT NULL
GROUP BY sender_id, currency, week_start
HAVING count(*) >= 2
