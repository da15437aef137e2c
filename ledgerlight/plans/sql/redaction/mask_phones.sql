SELECT note_id,
       regexp_replace(body, shape, '+\1\2\3***\4', 'g') AS masked_text,
       coalesce(len(regexp_extract_all(body, shape)), 0) AS mask_count
FROM (
    SELECT *, replace(
        '\+(\d)(?:(\d)\d?~?\d|~?(\d))~?\d{3,4}~?\d{1,2}(\d\d)\b', '~', '[\t-\r\p{Z}\x{FEFF}.-]'
    ) AS shape
    FROM case_notes
)
