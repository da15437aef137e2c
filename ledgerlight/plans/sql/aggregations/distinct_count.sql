SELECT resource, count(*) AS row_count, count(DISTINCT user_id) AS users
FROM audit_events
WHERE resource IS NOT NULL
GROUP BY resource
