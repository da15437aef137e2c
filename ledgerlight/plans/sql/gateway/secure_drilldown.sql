WITH matches AS (
    SELECT DISTINCT payment_id, ts, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, payment_type,
           error_code, error_message, processing_time_ms::DOUBLE AS ms
    FROM payments
    WHERE status IN ('failed', 'rejected')
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), types AS (
    SELECT payment_type, count(*) AS type_count,
           row_number() OVER (ORDER BY count(*) DESC, payment_type) AS type_position
    FROM matches WHERE payment_type IS NOT NULL GROUP BY payment_type QUALIFY type_position <= 10
), codes AS (
    SELECT payment_type, error_code, count(*) AS code_count,
           row_number() OVER (PARTITION BY payment_type ORDER BY count(*) DESC, error_code)
               AS code_position
    FROM matches WHERE error_code IS NOT NULL
    GROUP BY payment_type, error_code QUALIFY code_position <= 10
), hours AS (
    SELECT TIMESTAMPTZ '2024-01-30 00:00:00+00' + to_hours(n) AS hour_start
    FROM range(25) numbers(n)
), samples AS (
    SELECT *, row_number() OVER (PARTITION BY payment_type, error_code, hour_start
                                 ORDER BY ts DESC, payment_id) AS place,
           count(*) OVER bucket AS n, quantile_cont(ms, [0.5, 0.95, 0.99]) OVER bucket AS quantiles
    FROM matches
    WINDOW bucket AS (PARTITION BY payment_type, error_code, hour_start)
    QUALIFY place <= 3
), masked AS (
    SELECT *, redact(payment_type) AS safe_type, redact(error_code) AS safe_code,
           redact(error_message) AS safe_message
    FROM types JOIN codes USING (payment_type) CROSS JOIN hours
    LEFT JOIN samples USING (payment_type, error_code, hour_start)
)
SELECT type_position, code_position, hour_start, coalesce(place, 0)::INT AS sample_no,
       safe_type.text AS payment_type, safe_code.text AS error_code,
       (SELECT count(*) FROM matches) AS total, type_count, code_count, coalesce(n, 0) AS doc_count,
       quantiles[1] AS p50_ms, quantiles[2] AS p95_ms, quantiles[3] AS p99_ms, payment_id,
       safe_message.text AS error_message
FROM masked
