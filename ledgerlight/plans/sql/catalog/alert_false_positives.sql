SELECT rule_id, name, rule_type_id, count(*) AS alerts,
       count(*) - count(recovered_at) AS unrecovered,
       count(*) FILTER (verdict = 'confirmed') AS confirmed,
       count(*) FILTER (verdict = 'false_positive') AS false_positives,
       100 * false_positives / nullif(confirmed + false_positives, 0) AS false_positive_pct,
       avg(epoch_us(recovered_at) - epoch_us(fired_at)) FILTER (recovered_at >= fired_at) / 1e6
           AS avg_recovery_seconds
FROM (SELECT DISTINCT * FROM alert_events)
LEFT JOIN alert_rules USING (rule_id)
GROUP BY rule_id, name, rule_type_id
