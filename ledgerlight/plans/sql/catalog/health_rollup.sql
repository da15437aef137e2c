SELECT if(grouping(index_name) = 1, 'cluster', 'indices') AS level, cluster_name, index_name,
       if(bool_or(is_primary AND NOT active), 'red', 'yellow') AS status,
       count(DISTINCT node) AS number_of_nodes,
       count(*) FILTER (active AND is_primary) AS active_primary_shards,
       count(*) FILTER (active) AS active_shards,
       count(*) FILTER (state = 'UNASSIGNED') AS unassigned_shards
FROM (SELECT *, state IN ('STARTED', 'RELOCATING') AS active FROM shard_states)
GROUP BY cluster_name, ROLLUP (index_name)
HAVING bool_or(NOT active)
