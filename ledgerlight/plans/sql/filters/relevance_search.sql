WITH searches(search_text) AS (
    VALUES ('password access key'), ('Refund blocked transfer'), ('Rückruf café')
), sought AS (
    SELECT search_text, unnest(string_split(lower(search_text), ' ')) AS token FROM searches
), uses AS (
    SELECT note_id, token, count(*) AS times, count(*) OVER (PARTITION BY token) AS holding,
           sum(count(*)) OVER (PARTITION BY note_id) AS n_tokens
    FROM (
        SELECT note_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{Nd}]+')) AS token
        FROM case_notes
    )
    GROUP BY note_id, token
), corpus AS (
    SELECT count(DISTINCT note_id) AS notes, sum(times) / notes AS mean_tokens FROM uses
), scored AS (
    SELECT search_text, note_id,
           sum(ln(1 + (notes - holding + 0.5) / (holding + 0.5))
               * times / (times + 1.2 * (0.25 + 0.75 * n_tokens::DOUBLE / mean_tokens))) AS score
    FROM uses JOIN sought USING (token), corpus
    GROUP BY search_text, note_id
), best AS (
    SELECT *, count(*) OVER (PARTITION BY search_text) AS total,
           row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, note_id)
               AS position
    FROM scored
    QUALIFY position <= 100
), masked AS (
    SELECT best.*, redact(body) AS safe FROM best JOIN case_notes USING (note_id)
)
SELECT search_text, position, note_id, score, safe.text AS body, total FROM masked
