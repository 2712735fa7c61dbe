-- Per feed: landings, pages, bad chosen pages, records, last fetch and completeness.
WITH p AS (
    SELECT page_id, feed, page_no, fetched_at, body,
           CASE WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' THEN 'ok'
                ELSE 'bad_shape' END AS status,
           ROW_NUMBER() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages
), c AS (
    SELECT *, CASE WHEN status = 'ok' THEN json_array_length(body, '$.results') END AS record_count,
           CASE WHEN status = 'ok' AND json_type(body, '$.info.next') = 'VARCHAR'
                THEN NULLIF(json_extract_string(body, '$.info.next'), '') END AS next_url
    FROM p
), top AS (
    SELECT feed, arg_max(next_url IS NULL, page_no) AS ends FROM c WHERE rn = 1 GROUP BY feed
)
SELECT c.feed, CAST(COUNT(*) AS INTEGER) AS landings, CAST(COUNT(DISTINCT page_no) AS INTEGER) AS pages,
       CAST(COUNT(*) FILTER (WHERE rn = 1 AND status <> 'ok') AS INTEGER) AS bad_pages,
       CAST(COALESCE(SUM(record_count) FILTER (WHERE rn = 1 AND status = 'ok'), 0) AS BIGINT) AS records,
       CAST(MAX(fetched_at) AS TIMESTAMP) AS last_fetched_at,
       (MIN(page_no) FILTER (WHERE rn = 1) = 1
        AND COUNT(*) FILTER (WHERE rn = 1) = MAX(page_no) FILTER (WHERE rn = 1)
        AND COUNT(*) FILTER (WHERE rn = 1 AND status <> 'ok') = 0
        AND COALESCE(ANY_VALUE(top.ends), false)) AS complete
FROM c JOIN top ON c.feed = top.feed
GROUP BY c.feed
