WITH RECURSIVE spans AS (
    SELECT DISTINCT * FROM apm_spans
), calls (caller, callee) AS (
    SELECT p.service, s.service
    FROM spans s
    JOIN spans p ON p.trace_id = s.trace_id AND p.span_id = s.parent_span_id
    UNION ALL SELECT service, dependency FROM spans
), edges AS MATERIALIZED (
    SELECT caller, callee, count(*) AS n FROM calls WHERE caller <> callee GROUP BY caller, callee
), chains (caller, callee, hops) AS (
    SELECT caller, callee, 1 FROM edges
    UNION
    SELECT c.caller, e.callee, hops + 1
    FROM chains c
    JOIN edges e ON e.caller = c.callee
    WHERE hops < (SELECT count(DISTINCT caller) FROM edges)
)
SELECT caller AS service, callee AS depends_on, min(hops) AS hops,
       coalesce(min(n), 0) AS direct_calls
FROM chains
LEFT JOIN edges USING (caller, callee)
WHERE caller <> callee
GROUP BY caller, callee
