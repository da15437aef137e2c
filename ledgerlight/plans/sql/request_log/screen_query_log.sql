SELECT call_id,
       [word FOR word IN ['script', '_update', '_delete', '_bulk', 'ctx._source']
        IF contains(lower(screened), word)][1] AS blocked_word,
       blocked_word IS NULL AS allowed
FROM (
    SELECT call_id,
           CASE WHEN NOT json_valid(arguments) THEN arguments
                WHEN json_type(arguments) <> 'OBJECT' THEN arguments
                ELSE (arguments -> 'query')::VARCHAR END AS screened
    FROM tool_calls
    WHERE tool = 'search'
)
