-- Status, record count, chosen landing and next cursor of every landed page.
WITH p AS (
    SELECT page_id, feed, page_no, fetched_at, body,
           json_valid(body) AS valid,
           CASE WHEN json_valid(body) THEN json_type(body) END AS top_type,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_type(body, '$.results') END AS results_type
    FROM api_pages
), s AS (
    SELECT *, CASE WHEN NOT valid THEN 'not_json'
                   WHEN top_type = 'OBJECT' AND results_type = 'ARRAY' THEN 'ok'
                   ELSE 'bad_shape' END AS status,
           ROW_NUMBER() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM p
)
SELECT page_id, status,
       CAST(CASE WHEN status = 'ok' THEN json_array_length(body, '$.results') END AS INTEGER) AS record_count,
       rn = 1 AS chosen,
       CASE WHEN status = 'ok' AND json_type(body, '$.info.next') = 'VARCHAR'
            THEN NULLIF(json_extract_string(body, '$.info.next'), '') END AS next_url
FROM s
