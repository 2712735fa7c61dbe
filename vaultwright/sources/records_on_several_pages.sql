-- Record ids seen more than once in the chosen, well-formed landings, and whether the copies agree.
WITH flat AS (
    WITH chosen AS (
        SELECT page_id, body,
               ROW_NUMBER() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM api_pages
    ), ok AS (
        SELECT page_id, body FROM chosen
        WHERE rn = 1 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
    ), elements AS (
        SELECT page_id, unnest(json_extract(body, '$.results[*]')) AS r,
               generate_subscripts(json_extract(body, '$.results[*]'), 1) - 1 AS record_index
        FROM ok
    ), records AS (
        SELECT page_id, record_index, r FROM elements WHERE json_type(r) = 'OBJECT'
    )
    SELECT page_id, CAST(record_index AS INTEGER) AS record_index,
           CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.id') AS BIGINT) END AS id,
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
), per_id AS (
    SELECT id, COUNT(*) AS n, COUNT(DISTINCT page_id) AS pages FROM flat WHERE id IS NOT NULL GROUP BY id
), variants AS (
    SELECT id, COUNT(*) AS v FROM (
        SELECT DISTINCT id, name, status, species, type, gender, image, episode, url, created,
                        origin_name, origin_url, location_name, location_url
        FROM flat WHERE id IS NOT NULL)
    GROUP BY id
)
SELECT p.id AS record_id, CAST(p.n AS INTEGER) AS occurrences, CAST(p.pages AS INTEGER) AS pages, v.v = 1 AS identical
FROM per_id p JOIN variants v ON p.id = v.id
WHERE p.n >= 2
