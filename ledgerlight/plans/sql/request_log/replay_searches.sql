WITH readable AS MATERIALIZED (
    SELECT * FROM tool_calls WHERE tool = 'search' AND json_valid(arguments)
), searches AS (
    SELECT call_id, ts, arguments ->> '$.query.query.term."sender_id.keyword"' AS sender_id,
           arguments ->> '$.time_range' AS span,
           ts - to_hours(try_cast(span[5:-2] AS INT) * if(span[-1] = 'd', 24, 1)) AS range_start
    FROM readable
    WHERE (arguments ->> '$.index') = 'transactions-*'
      AND json_type(arguments, '$.query.query.term."sender_id.keyword"') = 'VARCHAR'
      AND (NOT json_exists(arguments, '$.time_range')
           OR regexp_full_match(span, 'now-[0-9]{1,3}[hd]'))
)
SELECT call_id, sender_id, range_start,
       (SELECT count(DISTINCT payment_id) FROM payments p
        WHERE p.sender_id = s.sender_id
          AND (range_start IS NULL OR p.ts BETWEEN range_start AND s.ts)) AS total
FROM searches s
