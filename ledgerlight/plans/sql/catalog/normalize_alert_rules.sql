SELECT rule_id, name, rule_type_id, enabled,
       coalesce(array_to_string(tags, ','), '') AS tags,
       coalesce(array_to_string(
           [entry.key || '=' || entry.value FOR entry IN list_sort(map_entries(schedule))], ','
       ), '') AS schedule,
       coalesce(execution_status.status, 'unknown') AS last_execution_status,
       execution_status.last_execution_date,
       execution_status.error.reason AS last_execution_status_reason
FROM alert_rules
