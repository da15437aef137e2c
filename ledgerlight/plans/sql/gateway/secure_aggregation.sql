WITH period AS (
    SELECT DISTINCT payment_id, iban, status
    FROM payments
    WHERE ts BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), top AS (
    SELECT iban, count(*) AS doc_count,
           count(*) FILTER (status IN ('failed', 'rejected')) AS failures,
           row_number() OVER (ORDER BY count(*) DESC, iban) AS position
    FROM period
    WHERE iban IS NOT NULL
    GROUP BY iban
    QUALIFY position <= 50
)
SELECT position, redact(iban).text AS bucket_key, doc_count, failures,
       (SELECT count(*) FROM period) AS total
FROM top
