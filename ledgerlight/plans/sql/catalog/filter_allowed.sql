SELECT entry_id, cluster_name, index_name
FROM index_catalog
WHERE index_name LIKE 'logs-%' OR index_name LIKE 'transactions-%'
