WITH hours AS (
    SELECT n // 24 AS day, n % 24 AS hour, to_timestamp(1704067200 + 3600 * n) AS hour_start
    FROM range(720) numbers(n)
), counted AS (
    SELECT day, hour, hour_start, count(DISTINCT event_id) AS events,
           events / nullif(sum(events) OVER (PARTITION BY day), 0) AS fraction
    FROM hours LEFT JOIN audit_events ON time_bucket(INTERVAL 1 HOUR, ts) = hour_start
    GROUP BY day, hour, hour_start
), shares AS (
    SELECT hour, coalesce(median(fraction), 0) AS share FROM counted GROUP BY hour
), levels AS (
    SELECT day, coalesce(median(events / nullif(share, 0)), 0) AS level
    FROM counted JOIN shares USING (hour) GROUP BY day
), fitted AS (
    SELECT hour_start, events, level * share AS expected
    FROM counted JOIN shares USING (hour) JOIN levels USING (day)
), scatter AS (
    SELECT coalesce(median(abs(events - expected) / sqrt(expected)), 0) AS spread
    FROM fitted WHERE expected > 0
)
SELECT fitted.*, greatest(expected / 4, 4 * spread * sqrt(expected)) AS allowed_deficit,
       expected - events > allowed_deficit AS is_dip
FROM fitted, scatter
