-- The staging rows implied by the landed pages: the latest landing of every page,
-- well-formed bodies only, one row per object in results.
WITH chosen AS (
    SELECT page_id, body,
           ROW_NUMBER() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages
), ok AS (
    SELECT page_id, body FROM chosen
    WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), elements AS (
    SELECT unnest(json_extract(body, '$.results[*]')) AS r FROM ok
), records AS (
    SELECT r FROM elements WHERE json_type(r) = 'OBJECT'
)
SELECT CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.id') AS BIGINT) END AS id,
       json_extract_string(r, '$.name') AS name,
       json_extract_string(r, '$.status') AS status,
       json_extract_string(r, '$.species') AS species,
       json_extract_string(r, '$.type') AS type,
       json_extract_string(r, '$.gender') AS gender,
       json_extract_string(r, '$.image') AS image,
       CASE WHEN json_type(r, '$.episode') = 'ARRAY'
            THEN array_to_string(list_filter(json_extract_string(r, '$.episode[*]'), lambda x: x IS NOT NULL), ',')
       END AS episode,
       json_extract_string(r, '$.url') AS url,
       json_extract_string(r, '$.created') AS created,
       CASE WHEN json_type(r, '$.origin') = 'OBJECT' THEN json_extract_string(r, '$.origin.name') END AS origin_name,
       CASE WHEN json_type(r, '$.origin') = 'OBJECT' THEN json_extract_string(r, '$.origin.url') END AS origin_url,
       CASE WHEN json_type(r, '$.location') = 'OBJECT' THEN json_extract_string(r, '$.location.name') END AS location_name,
       CASE WHEN json_type(r, '$.location') = 'OBJECT' THEN json_extract_string(r, '$.location.url') END AS location_url
FROM records
