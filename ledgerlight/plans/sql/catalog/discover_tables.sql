SELECT cluster_name, index_name,
       row_number() OVER (PARTITION BY cluster_name ORDER BY doc_count DESC, entry_id) AS position,
       doc_count,
       count(*) OVER (PARTITION BY cluster_name) AS total_indices,
       least(total_indices, 10) AS discovered
FROM (
    SELECT *,
           coalesce(try_cast(regexp_extract(docs_count, '^\s*([+-]?\d+)', 1) AS BIGINT), 0)
               AS doc_count
    FROM index_catalog
)
QUALIFY position <= 10
