WITH entries AS (
    SELECT DISTINCT index_name, log_id, ts, log_level, message
    FROM app_logs WHERE index_name LIKE 'logs-app-%' OR index_name LIKE 'logs-batch-%'
), uses AS (
    SELECT log_id, token, count(*) AS times, count(*) OVER (PARTITION BY token) AS holding,
           sum(count(*)) OVER (PARTITION BY log_id) AS n_tokens
    FROM (
        SELECT log_id, unnest(regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+')) AS token
        FROM entries
    )
    GROUP BY log_id, token
), corpus AS (
    SELECT count(DISTINCT log_id) AS texts, sum(times) / texts AS mean_tokens FROM uses
), scored AS (
    SELECT log_id,
           sum(ln(1 + (texts - holding + 0.5) / (holding + 0.5))
               * times / (times + 1.2 * (0.25 + 0.75 * n_tokens::DOUBLE / mean_tokens))) AS score
    FROM uses, corpus
    WHERE token IN ('mailbox', 'full', 'posting', 'rolled', 'back')
    GROUP BY log_id
), best AS (
    SELECT *, count(*) OVER () AS total,
           row_number() OVER (ORDER BY round(score, 9) DESC, log_id) AS position
    FROM scored JOIN entries USING (log_id)
    WHERE log_level = 'ERROR'
      AND ts BETWEEN TIMESTAMPTZ '2024-01-24 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
    QUALIFY position <= 100
), masked AS (
    SELECT *, redact(message) AS safe FROM best
)
SELECT position, index_name AS source_index, log_id, ts, score, safe.text AS message,
       safe.masks::BIGINT AS redaction_count, total
FROM masked
