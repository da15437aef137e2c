WITH transfers AS (
    SELECT DISTINCT payment_id, sender_id, receiver_id, currency, amount, ts
    FROM payments
    WHERE status IN ('completed', 'settled') AND amount > 0 AND sender_id <> receiver_id
      AND ts IS NOT NULL AND currency IS NOT NULL
), movements AS (
    SELECT receiver_id AS account, sender_id AS party, true AS is_inflow, * FROM transfers
    UNION ALL
    SELECT sender_id, receiver_id, false, * FROM transfers
), totals AS (
    SELECT *, row_number() OVER in_time AS turn,
           sum(if(is_inflow, amount, 0)) OVER in_time AS received,
           sum(if(is_inflow, 0, amount)) OVER in_time AS sent
    FROM movements
    WINDOW in_time AS (PARTITION BY account, currency ORDER BY ts, is_inflow, payment_id)
), spending AS (
    SELECT *, sent - max(greatest(sent - received, 0))
                     OVER (PARTITION BY account, currency ORDER BY turn) AS spent
    FROM totals
), stretches AS MATERIALIZED (
    SELECT *, lag(spent, 1, 0) OVER (PARTITION BY account, currency ORDER BY turn) AS spent_before
    FROM spending
), links AS (
    SELECT i AS inflow, o AS outflow,
           least(i.received, o.spent) - greatest(i.received - i.amount, o.spent_before) AS traced
    FROM stretches i JOIN stretches o ON i.account = o.account AND i.currency = o.currency
    WHERE i.is_inflow AND NOT o.is_inflow AND traced > 0 AND o.ts <= i.ts + INTERVAL 72 HOUR
), sides AS (
    SELECT 'fan_out' AS pattern, inflow AS whole, outflow AS part, traced FROM links
    UNION ALL
    SELECT 'fan_in', outflow, inflow, traced FROM links
)
SELECT pattern, whole.payment_id, whole.account, whole.currency, whole.ts, whole.amount,
       sum(traced)::DECIMAL(28, 2) AS traced_amount, count(*) AS transfers,
       count(DISTINCT part.party) AS parties, min(part.ts) AS first_ts, max(part.ts) AS last_ts
FROM sides
GROUP BY ALL
HAVING parties >= 3 AND 100 * traced_amount >= 90 * min(whole.amount)
