SELECT row_number() OVER (ORDER BY count(*) DESC, tag) AS position, tag, count(*) AS doc_count,
       count(*) FILTER (status IN ('failed', 'rejected')) AS failures
FROM (SELECT DISTINCT payment_id, status, unnest(tags) AS tag FROM payments)
WHERE tag IS NOT NULL
GROUP BY tag
QUALIFY position <= 10
