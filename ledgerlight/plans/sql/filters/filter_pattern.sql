SELECT event_id, resource,
       regexp_full_match(resource, '(?s).*holder-vault\...') AS by_wildcard,
       regexp_full_match(resource, 'admin-[a-z]+') AS by_regex
FROM audit_events
WHERE by_wildcard OR by_regex
