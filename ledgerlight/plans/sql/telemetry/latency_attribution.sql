WITH spans AS (
    SELECT DISTINCT span_id, trace_id, parent_span_id, service, dependency, is_error,
           floor(epoch_us(ts) / 1000)::BIGINT AS began, began + greatest(duration_ms, 0) AS ended
    FROM apm_spans
), children AS (
    SELECT p.span_id, c.span_id AS child, c.is_error,
           greatest(c.began, p.began) AS began, least(c.ended, p.ended) AS ended
    FROM spans p
    JOIN spans c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
    WHERE c.span_id != p.span_id
), waits AS (
    SELECT span_id, sum(greatest(ended - greatest(began, reached), 0)) AS waited,
           bool_or(is_error) AS child_failed
    FROM (
        SELECT *, max(ended) OVER (PARTITION BY span_id ORDER BY began, child
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM children
    )
    GROUP BY span_id
)
SELECT service, dependency, count(*) AS spans, sum(ended - began)::BIGINT AS total_ms,
       sum(ended - began - coalesce(waited, 0))::BIGINT AS own_ms,
       count(*) FILTER (is_error) AS errors,
       count(*) FILTER (is_error AND child_failed IS NOT TRUE) AS error_origins
FROM spans LEFT JOIN waits USING (span_id)
GROUP BY service, dependency
