SELECT CASE WHEN grouping(index_name) = 1 THEN 'cluster'
            WHEN grouping(shard) = 1 THEN 'indices' ELSE 'shards' END AS level,
       cluster_name, index_name, shard,
       CASE WHEN bool_or(is_primary AND NOT active) THEN 'red'
            WHEN bool_or(NOT active) THEN 'yellow' ELSE 'green' END AS status,
       count(DISTINCT node) AS number_of_nodes,
       count(*) FILTER (active AND is_primary) AS active_primary_shards,
       count(*) FILTER (active) AS active_shards,
       count(*) FILTER (state = 'UNASSIGNED') AS unassigned_shards
FROM (SELECT *, state IN ('STARTED', 'RELOCATING') AS active FROM shard_states)
GROUP BY cluster_name, ROLLUP (index_name, shard)
