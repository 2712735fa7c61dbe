-- Missing, extra and wrongly shaped fields of the records in chosen, well-formed landings.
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
    SELECT page_id, CAST(record_index AS INTEGER) AS record_index, r, json_keys(r) AS keys,
           CASE WHEN json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(r, '$.id') AS BIGINT) END
               AS record_id
    FROM elements WHERE json_type(r) = 'OBJECT'
), fields(f) AS (
    VALUES ('id'), ('name'), ('status'), ('species'), ('type'), ('gender'), ('origin'), ('location'),
           ('image'), ('episode'), ('url'), ('created')
), issues AS (
    SELECT page_id, record_index, record_id, 'missing:' || f AS issue
    FROM records JOIN fields ON NOT list_contains(keys, f)
    UNION ALL
    SELECT page_id, record_index, record_id, 'extra:' || k
    FROM (SELECT *, unnest(keys) AS k FROM records)
    WHERE k NOT IN ('id', 'name', 'status', 'species', 'type', 'gender', 'origin', 'location',
                    'image', 'episode', 'url', 'created')
    UNION ALL
    SELECT page_id, record_index, record_id, 'origin_not_object' FROM records
    WHERE list_contains(keys, 'origin') AND json_type(r, '$.origin') <> 'OBJECT'
    UNION ALL
    SELECT page_id, record_index, record_id, 'location_not_object' FROM records
    WHERE list_contains(keys, 'location') AND json_type(r, '$.location') <> 'OBJECT'
    UNION ALL
    SELECT page_id, record_index, record_id, 'origin_no_url' FROM records
    WHERE json_type(r, '$.origin') = 'OBJECT' AND NOT list_contains(json_keys(r, '$.origin'), 'url')
    UNION ALL
    SELECT page_id, record_index, record_id, 'location_no_url' FROM records
    WHERE json_type(r, '$.location') = 'OBJECT' AND NOT list_contains(json_keys(r, '$.location'), 'url')
    UNION ALL
    SELECT page_id, record_index, record_id, 'episode_not_list' FROM records
    WHERE list_contains(keys, 'episode') AND json_type(r, '$.episode') <> 'ARRAY'
)
SELECT DISTINCT page_id, record_index, record_id, issue FROM issues
