WITH page AS (
    SELECT *, execution_status.error.reason AS why, count(*) OVER (PARTITION BY space_id) AS total
    FROM alert_rules
    WHERE rule_type_id = 'apm.error_rate' AND list_contains(tags, 'critical')
    QUALIFY row_number() OVER (PARTITION BY space_id ORDER BY name, rule_id) <= 20
)
SELECT space_id, rule_id, redact(name).text AS name, enabled,
       execution_status.last_execution_date, redact(why).text AS reason,
       total, count(*) OVER (PARTITION BY space_id) AS returned
FROM page
WHERE execution_status.status = 'active'
