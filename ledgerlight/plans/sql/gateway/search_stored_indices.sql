WITH matches AS (
    SELECT DISTINCT index_name, log_id, ts, service, message
    FROM app_logs
    WHERE (index_name LIKE 'logs-app-%' OR index_name LIKE 'logs-gateway-%') AND log_level = 'ERROR'
      AND ts BETWEEN TIMESTAMPTZ '2024-01-24 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
), parts AS (
    SELECT 'hit' AS part, row_number() OVER (ORDER BY ts DESC, log_id) AS position,
           index_name AS source_index, log_id, ts, message AS raw, NULL::BIGINT AS doc_count
    FROM matches QUALIFY position <= 100
    UNION ALL
    SELECT 'service', row_number() OVER (ORDER BY count(*) DESC, service) AS position,
           NULL, NULL, NULL, service, count(*)
    FROM matches WHERE service IS NOT NULL GROUP BY service QUALIFY position <= 20
    UNION ALL
    SELECT 'message', row_number() OVER (ORDER BY count(*) DESC, message) AS position,
           NULL, NULL, NULL, message, count(*)
    FROM matches WHERE message IS NOT NULL GROUP BY message QUALIFY position <= 1000
), masked AS (
    SELECT *, redact(raw) AS safe FROM parts
)
SELECT part, position, source_index, log_id, ts, safe.text AS value, doc_count,
       (SELECT count(*) FROM matches) AS total,
       (sum(safe.masks) OVER ())::BIGINT AS redaction_count
FROM masked
