WITH documents AS MATERIALIZED (
    SELECT log_id, index_name, context AS doc
    FROM app_logs
    WHERE CASE WHEN json_valid(context) THEN json_type(context) = 'OBJECT' END
)
SELECT log_id, index_name,
       CASE WHEN regexp_full_match(doc ->> 'http_status', '[0-9]{1,9}')
            THEN (doc ->> 'http_status')::INT END AS http_status,
       CASE WHEN json_type(doc, 'elapsed_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(doc ->> 'elapsed_ms', '[0-9]+(\.[0-9]+)?')
            THEN (doc ->> 'elapsed_ms')::DOUBLE END AS elapsed_ms,
       CASE doc ->> 'retry' WHEN 'true' THEN true WHEN 'false' THEN false END AS retry,
       CASE WHEN json_type(doc, '$.client.ip') = 'VARCHAR'
            THEN doc ->> '$.client.ip' END AS client_ip
FROM documents
