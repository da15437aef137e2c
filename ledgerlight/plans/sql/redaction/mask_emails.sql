SELECT log_id,
       regexp_replace(
           message, '\b([\w.%+-])[\w.%+-]*(@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})\b', '\1***\2', 'g'
       ) AS masked_text,
       coalesce(len(regexp_extract_all(message, '\b[\w.%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\b')), 0)
           AS mask_count
FROM app_logs
