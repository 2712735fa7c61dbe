-- Pages landed more than once and whether all their bodies are identical.
SELECT feed, page_no, CAST(COUNT(*) AS INTEGER) AS landings, CAST(MIN(fetched_at) AS TIMESTAMP) AS first_fetched_at,
       CAST(MAX(fetched_at) AS TIMESTAMP) AS last_fetched_at, COUNT(DISTINCT body) = 1 AS same_body
FROM api_pages GROUP BY feed, page_no HAVING COUNT(*) >= 2
