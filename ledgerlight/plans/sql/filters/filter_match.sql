SELECT log_id,
       len(list_intersect(
           regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+'), ['pool', 'timeout']
       ))::INT AS matched_tokens,
       matched_tokens = 2 AS matches_all
FROM app_logs
WHERE matched_tokens > 0
