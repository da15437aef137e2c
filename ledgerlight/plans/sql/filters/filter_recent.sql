SELECT *
FROM alert_events
WHERE fired_at BETWEEN TIMESTAMPTZ '2024-01-30 12:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
