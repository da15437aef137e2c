WITH RECURSIVE spans AS (
    SELECT DISTINCT span_id, trace_id, parent_span_id, service FROM apm_spans
), placed (span_id, trace_id, root_span_id, root_service, link_state, ancestors) AS (
    SELECT span_id, trace_id, span_id, service,
           if(parent_span_id IS NULL, 'complete', 'orphaned'), []::BIGINT[]
    FROM spans s
    WHERE NOT EXISTS (
        SELECT 1 FROM spans p WHERE p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    )
    UNION ALL
    SELECT s.span_id, s.trace_id, root_span_id, root_service, link_state, ancestors || [p.span_id]
    FROM placed p
    JOIN spans s ON s.trace_id = p.trace_id AND s.parent_span_id = p.span_id
), below AS (
    SELECT span_id, count(*) AS n FROM (SELECT unnest(ancestors) AS span_id FROM placed) GROUP BY 1
)
SELECT span_id, spans.trace_id, root_span_id, root_service, len(ancestors)::INT AS depth,
       CASE WHEN link_state IS NOT NULL THEN coalesce(n, 0) END AS descendants,
       coalesce(link_state, 'loop') AS link_state
FROM spans
LEFT JOIN placed USING (span_id)
LEFT JOIN below USING (span_id)
