WITH decided AS (
    SELECT DISTINCT payment_id, payment_type, processing_time_ms,
           if(status = 'completed', 'success', 'failure') AS outcome
    FROM payments
    WHERE status IN ('failed', 'rejected', 'error', 'completed') AND payment_type IS NOT NULL
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 00:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
)
SELECT outcome, payment_type, count(*) AS tx_count,
       100 * count(*) / (SELECT count(*) FROM decided o WHERE o.outcome = d.outcome) AS share_pct,
       avg(processing_time_ms) AS avg_ms,
       (SELECT avg(processing_time_ms) FROM decided o WHERE o.outcome = d.outcome) AS outcome_avg_ms
FROM decided d
GROUP BY outcome, payment_type
