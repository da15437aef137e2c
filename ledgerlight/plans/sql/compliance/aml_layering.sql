WITH RECURSIVE transfers AS MATERIALIZED (
    SELECT DISTINCT payment_id, sender_id, receiver_id, currency, amount, ts
    FROM payments
    WHERE status IN ('completed', 'settled') AND amount > 0 AND sender_id <> receiver_id
      AND ts IS NOT NULL AND currency IS NOT NULL
), successors AS MATERIALIZED (
    SELECT arrival.payment_id AS id, onward.payment_id AS next_id,
           onward.receiver_id AS next_account
    FROM transfers arrival JOIN transfers onward
      ON onward.sender_id = arrival.receiver_id AND onward.currency = arrival.currency
    WHERE epoch_us(onward.ts) - epoch_us(arrival.ts) BETWEEN 1 AND 72 * 3600000000
      AND onward.amount BETWEEN arrival.amount::DECIMAL(30, 2) * 0.9 AND arrival.amount
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY onward.ts, next_id) = 1
), chains AS (
    SELECT payment_id AS first_id, payment_id AS last_id, [sender_id, receiver_id] AS accounts
    FROM transfers
    UNION ALL
    SELECT first_id, next_id, list_append(accounts, next_account)
    FROM chains JOIN successors ON id = last_id
    WHERE NOT list_contains(accounts, next_account)
), found AS (
    SELECT accounts[1] AS origin, accounts[-1] AS destination, opening.currency, accounts,
           if(row_number() OVER (PARTITION BY destination, first_id) = 1, opening.amount, 0)
               AS sent,
           if(row_number() OVER (PARTITION BY origin, last_id) = 1, closing.amount, 0)
               AS received,
           opening.ts AS opened, closing.ts AS closed
    FROM chains
    JOIN transfers opening ON opening.payment_id = first_id
    JOIN transfers closing ON closing.payment_id = last_id
    WHERE len(accounts) > 2
)
SELECT origin, destination, currency, count(*) AS routes, count(DISTINCT accounts[2]) AS branches,
       branches > 1 AS is_split, max(len(accounts) - 1)::INT AS max_hops,
       sum(sent)::DECIMAL(28, 2) AS sent_amount, sum(received)::DECIMAL(28, 2) AS received_amount,
       min(opened) AS first_ts, max(closed) AS last_ts
FROM found
GROUP BY origin, destination, currency
