SELECT payment_id, ts, error_code
FROM payments
WHERE contains(
    ' ' || array_to_string(regexp_extract_all(lower(error_message), '[\p{L}\p{Nd}]+'), ' ') || ' ',
    ' timed out '
)
