SELECT payment_id,
       regexp_replace(
           error_message, '\b([A-Z]{2}\d{2})[A-Z0-9]{7,26}([A-Z0-9]{4})\b', '\1****\2', 'g'
       ) AS masked_text,
       coalesce(len(regexp_extract_all(error_message, '\b[A-Z]{2}\d{2}[A-Z0-9]{11,30}\b')), 0)
           AS mask_count
FROM payments
