WITH counted AS (
    SELECT time_bucket(INTERVAL 1 HOUR, fired_at) AS bucket, count(DISTINCT alert_id) AS alerts
    FROM alert_events
    GROUP BY bucket
), hours AS (
    SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM counted
)
SELECT bucket, coalesce(alerts, 0) AS doc_count
FROM hours
LEFT JOIN counted USING (bucket)
