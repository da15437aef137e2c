WITH series AS (
    SELECT dependency, time_bucket(INTERVAL 5 MINUTE, ts) AS bucket, avg(duration_ms) AS ms
    FROM apm_spans
    WHERE dependency IS NOT NULL AND duration_ms IS NOT NULL
      AND ts BETWEEN TIMESTAMPTZ '2024-01-30 18:00:00+00' AND TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY dependency, bucket
), breaches AS (
    SELECT *, greatest(avg(ms) OVER past + 3 * stddev_samp(ms) OVER past, 2 * avg(ms) OVER past)
                  AS threshold_ms
    FROM series
    WINDOW past AS (
        PARTITION BY dependency ORDER BY bucket ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER past = 12 AND ms > threshold_ms
), onsets AS (
    SELECT * FROM breaches QUALIFY row_number() OVER (PARTITION BY dependency ORDER BY bucket) = 1
), ends AS (
    SELECT dependency, count(*) AS buckets, arg_max(ms, bucket) AS last_ms FROM series GROUP BY 1
)
SELECT dependency, buckets, bucket AS onset, ms AS onset_ms, threshold_ms,
       coalesce(last_ms > threshold_ms, false) AS ongoing
FROM ends
LEFT JOIN onsets USING (dependency)
