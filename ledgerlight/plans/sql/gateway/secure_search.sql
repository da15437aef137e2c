WITH matches AS (
    SELECT DISTINCT payment_id, ts, amount, iban, memo, error_message, card.pan
    FROM payments
    WHERE status IN ('failed', 'rejected')
      AND ts BETWEEN TIMESTAMPTZ '2024-01-24 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), page AS (
    SELECT *, row_number() OVER (ORDER BY ts DESC, payment_id) AS position,
           count(*) OVER () AS total
    FROM matches
    QUALIFY position <= 100
), masked AS (
    SELECT *, redact(iban) AS a, redact(memo) AS b, redact(error_message) AS c, redact(pan) AS d
    FROM page
)
SELECT position, payment_id, ts, amount,
       a.text AS iban, b.text AS memo, c.text AS error_message, d.text AS card_pan,
       a.masks + b.masks + c.masks + d.masks AS redaction_count, total
FROM masked
