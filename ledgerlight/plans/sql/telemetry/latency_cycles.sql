WITH series AS (
    SELECT dependency,
           (epoch_us(ts) - epoch_us(TIMESTAMPTZ '2024-01-29 00:00:00+00')) // 60000000 AS t,
           ln(1 + avg(duration_ms)) AS y
    FROM (SELECT DISTINCT span_id, dependency, ts, duration_ms FROM apm_spans)
    WHERE dependency IS NOT NULL AND duration_ms >= 0
      AND ts >= TIMESTAMPTZ '2024-01-29 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
    GROUP BY dependency, t
), residuals AS (
    SELECT dependency, t, y - regr_intercept(y, t) OVER own - regr_slope(y, t) OVER own * t AS r
    FROM series WINDOW own AS (PARTITION BY dependency)
), powers AS (
    SELECT dependency, k, count(*) AS n,
           CASE WHEN n >= 3 AND sum(r * r) >= 1e-9 THEN
               (sum(r * cos(2 * pi() * (k * t % 2880) / 2880)) ** 2
                + sum(r * sin(2 * pi() * (k * t % 2880) / 2880)) ** 2) / sum(r * r)
           END AS strength,
           max(strength) OVER (PARTITION BY dependency) AS peak_power
    FROM residuals, range(3, 1440) cycles(k)
    GROUP BY dependency, k
)
SELECT dependency, n AS minutes, peak_power,
       coalesce(peak_power > greatest(n / 8, ln(143700)), false) AS is_periodic,
       if(is_periodic, 2880 / min(k) FILTER (strength >= peak_power - 1e-9), NULL) AS period_minutes
FROM powers
GROUP BY dependency, n, peak_power
