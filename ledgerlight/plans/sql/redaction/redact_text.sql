SELECT note_id, masked.text AS redacted_text, masked.masks AS redaction_count,
       masked.types AS redacted_types
FROM (SELECT note_id, redact(body) AS masked FROM case_notes)
