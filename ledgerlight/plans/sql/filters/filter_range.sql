SELECT span_id, ts, service, dependency, duration_ms
FROM apm_spans
WHERE duration_ms >= 1000 AND duration_ms < 10000
