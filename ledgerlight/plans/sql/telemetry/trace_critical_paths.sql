WITH RECURSIVE spans AS MATERIALIZED (
    SELECT DISTINCT span_id, trace_id, parent_span_id, service, dependency,
           (epoch_us(ts) - (epoch_us(ts) % 1000 + 1000) % 1000) // 1000 AS starts,
           starts + greatest(duration_ms, 0) AS ends
    FROM apm_spans
), clipped AS MATERIALIZED (
    SELECT span_id, trace_id, NULL::BIGINT AS parent, span_id AS root_span_id, starts, ends
    FROM spans child ANTI JOIN spans above
      ON above.trace_id = child.trace_id AND above.span_id = child.parent_span_id
    UNION ALL
    SELECT child.span_id, child.trace_id, above.span_id, root_span_id,
           greatest(child.starts, above.starts), least(child.ends, above.ends)
    FROM clipped above JOIN spans child
      ON above.trace_id = child.trace_id AND above.span_id = child.parent_span_id
), steps AS MATERIALIZED (
    -- A critical span leads to its last child, and to the last sibling that ends before it starts.
    SELECT origin, child.span_id
    FROM (
        SELECT span_id AS origin, span_id AS parent, ends AS deadline FROM clipped
        UNION ALL
        SELECT span_id, parent, starts FROM clipped
    ) JOIN clipped child USING (parent)
    WHERE starts < ends AND ends <= deadline
    QUALIFY row_number() OVER (PARTITION BY origin, parent ORDER BY ends DESC, starts, span_id) = 1
), reached AS (
    SELECT span_id FROM clipped WHERE parent IS NULL
    UNION ALL
    SELECT steps.span_id FROM reached JOIN steps ON origin = reached.span_id
), critical AS (
    SELECT span_id, parent, root_span_id, ends - starts AS run
    FROM clipped JOIN reached USING (span_id)
)
SELECT span_id, trace_id, root_span_id, service, dependency,
       (run - coalesce(waited, 0))::BIGINT AS critical_ms
FROM critical JOIN spans USING (span_id)
LEFT JOIN (SELECT parent AS span_id, sum(run) AS waited FROM critical GROUP BY parent)
    USING (span_id)
