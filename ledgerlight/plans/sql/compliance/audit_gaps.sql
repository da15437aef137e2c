SELECT gap_start, gap_start + INTERVAL 1 HOUR AS gap_end
FROM (SELECT TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_hours(range) AS gap_start FROM range(720))
WHERE NOT EXISTS (SELECT 1 FROM audit_events WHERE time_bucket(INTERVAL 1 HOUR, ts) = gap_start)
