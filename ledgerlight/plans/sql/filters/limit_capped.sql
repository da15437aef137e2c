SELECT row_number() OVER (ORDER BY duration_ms DESC NULLS LAST, span_id) AS position,
       *, count(*) OVER () AS total
FROM (SELECT DISTINCT span_id, service, duration_ms FROM apm_spans)
QUALIFY position <= 100
