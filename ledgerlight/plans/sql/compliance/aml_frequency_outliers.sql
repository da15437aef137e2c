WITH daily AS (
    SELECT timezone('UTC', ts)::DATE AS day, sender_id, count(DISTINCT payment_id) AS tx_count
    FROM payments
    WHERE sender_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY day, sender_id
), days AS (
    SELECT day, count(*) AS n, sum(tx_count) AS total, sum(tx_count * tx_count) AS squares,
           avg(tx_count) AS day_mean, stddev_samp(tx_count) AS day_stddev
    FROM daily
    GROUP BY day
)
SELECT day, sender_id, tx_count, n AS active_accounts, day_mean, day_stddev
FROM daily
JOIN days USING (day)
WHERE n * tx_count > total
  AND (n * tx_count - total) * (n * tx_count - total) * (n - 1)
      > 9 * n * (n * squares - total * total)
