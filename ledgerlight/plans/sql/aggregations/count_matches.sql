SELECT count(DISTINCT log_id) AS total
FROM app_logs
WHERE log_level = 'ERROR'
  AND ts BETWEEN TIMESTAMPTZ '2024-01-24 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
