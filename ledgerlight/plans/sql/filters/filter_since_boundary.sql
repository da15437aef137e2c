SELECT expression, range_start,
       (SELECT count(DISTINCT payment_id) FROM payments
        WHERE ts BETWEEN range_start AND TIMESTAMPTZ '2024-01-25 15:45:00+00') AS doc_count
FROM (VALUES
    ('now/d', TIMESTAMPTZ '2024-01-25 00:00:00+00'),
    ('now-1d/d', TIMESTAMPTZ '2024-01-24 00:00:00+00'),
    ('now/w', TIMESTAMPTZ '2024-01-22 00:00:00+00'),
    ('now-1M/M', TIMESTAMPTZ '2023-12-01 00:00:00+00'),
    ('now/y', TIMESTAMPTZ '2024-01-01 00:00:00+00')
) AS ranges (expression, range_start)
