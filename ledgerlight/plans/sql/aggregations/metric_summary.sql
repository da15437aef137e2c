SELECT service, count(*) AS doc_count, count(duration_ms) AS timed,
       sum(duration_ms)::BIGINT AS total_ms, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM (SELECT DISTINCT * FROM apm_spans)
GROUP BY service
