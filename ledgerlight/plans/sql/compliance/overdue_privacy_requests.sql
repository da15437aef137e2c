SELECT request_id, user_id, kind, requested_at,
       closed_at IS NULL OR closed_at > today AS still_open,
       (epoch_us(if(still_open, today, closed_at)) - epoch_us(requested_at)) / 86400e6 - 30
           AS days_late
FROM (SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS today FROM privacy_requests)
WHERE days_late > 0
