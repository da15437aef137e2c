WITH pairs AS (
    SELECT sender_id, receiver_id, count(DISTINCT payment_id) AS doc_count,
           (sum(doc_count) OVER (PARTITION BY sender_id))::BIGINT AS sender_count
    FROM payments
    WHERE sender_id IS NOT NULL
    GROUP BY sender_id, receiver_id
)
SELECT sender_id, receiver_id,
       row_number() OVER (PARTITION BY sender_id ORDER BY doc_count DESC, receiver_id) AS position,
       doc_count, sender_count
FROM pairs
WHERE receiver_id IS NOT NULL
QUALIFY position <= 10
