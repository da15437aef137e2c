WITH flat AS (
    SELECT DISTINCT * EXCLUDE (card, sepa, tags), nullif(list_count(tags), 0) AS tags,
           card.card_type AS "card.card_type",
           card.merchant_category_code AS "card.merchant_category_code",
           card.terminal_id AS "card.terminal_id", card.pan AS "card.pan",
           sepa.sepa_type AS "sepa.sepa_type", sepa.mandate_id AS "sepa.mandate_id"
    FROM payments
    WHERE ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), failures AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM flat WHERE status IN ('failed', 'rejected', 'error'))
    ON COLUMNS(*) INTO NAME field VALUE in_failures
), successes AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM flat WHERE status = 'completed')
    ON COLUMNS(*) INTO NAME field VALUE in_successes
)
SELECT field, in_failures, in_successes, in_failures > 0 AND in_successes = 0 AS failure_only
FROM failures
JOIN successes USING (field)
