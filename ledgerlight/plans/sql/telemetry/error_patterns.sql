WITH worded AS (
    SELECT service, ts, regexp_extract_all(split_part(message, chr(10), 1), '[^ \t\r]+') AS words
    FROM app_logs
    WHERE log_level = 'ERROR'
)
SELECT translate(
           array_to_string([if(regexp_matches(w, '[0-9@]'), '<*>', w) FOR w IN words], ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ) AS pattern,
       count(*) AS occurrences, count(DISTINCT service) AS services,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM worded
WHERE len(words) > 0
GROUP BY 1
