SELECT note_id,
       regexp_replace(body, '\b\d{3}-\d{2}-\d{4}\b', '***-**-****', 'g') AS masked_text,
       coalesce(len(regexp_extract_all(body, '\b\d{3}-\d{2}-\d{4}\b')), 0) AS mask_count
FROM case_notes
