SELECT call_id,
       CASE WHEN NOT json_valid(arguments) THEN NULL
            WHEN json_type(arguments, '$.index') = 'VARCHAR'
            THEN arguments ->> '$.index' END AS target,
       CASE WHEN target IS NULL OR NOT regexp_full_match(target, '[a-zA-Z0-9.*,_-]+') THEN 'invalid'
            WHEN regexp_full_match(target || ',', '((logs|transactions)-[^,]*,)+') THEN 'allowed'
            ELSE 'denied' END AS verdict
FROM tool_calls
WHERE tool = 'search'
