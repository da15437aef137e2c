WITH decided AS (
    SELECT DISTINCT payment_id, status <> 'completed' AS failed, payment_type, currency,
           sender_country, receiver_country, sender_id, receiver_id, card.card_type, sepa.sepa_type
    FROM payments
    WHERE status IN ('failed', 'rejected', 'error', 'completed')
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), overall AS (
    SELECT count(*) FILTER (failed) AS all_failures, count(*) FILTER (NOT failed) AS all_successes
    FROM decided
), combinations AS MATERIALIZED (
    SELECT payment_type, currency, sender_country, receiver_country, sender_id, receiver_id,
           card_type, sepa_type,
           list_distinct(['1' || payment_type, '2' || currency, '3' || sender_country,
                          '4' || receiver_country, '5' || sender_id, '6' || receiver_id,
                          '7' || card_type, '8' || sepa_type]) AS items,
           8 - bit_count(grouping(payment_type, currency, sender_country, receiver_country,
                                  sender_id, receiver_id, card_type, sepa_type))::INT AS n_fields,
           count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS successes
    FROM decided
    GROUP BY CUBE (payment_type, currency, sender_country, receiver_country, sender_id, receiver_id,
                   card_type, sepa_type)
    HAVING failures >= 3
)
SELECT whole.* EXCLUDE (items), 100 * failures / (failures + successes) AS failure_rate_pct,
       100 * failures / all_failures AS share_pct
FROM combinations whole, overall
WHERE len(items) = n_fields AND n_fields > 0 AND 100 * failures >= all_failures
  AND failures * all_successes >= 2 * successes * all_failures
  AND NOT EXISTS (
      FROM combinations part
      WHERE len(part.items) = part.n_fields AND part.n_fields < whole.n_fields
        AND list_has_all(whole.items, part.items)
        AND part.failures * whole.successes >= whole.failures * part.successes
  )
