-- Per staging column: NULL, blank, 'unknown' and distinct value counts.
SELECT 'id' AS column_name, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count,
       CAST(0 AS BIGINT) AS blank_count,
       CAST(0 AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT id) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'name' AS column_name, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE name IS NOT NULL AND trim(name, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE name = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT name) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'status' AS column_name, CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE status IS NOT NULL AND trim(status, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE status = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT status) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'species' AS column_name, CAST(COUNT(*) FILTER (WHERE species IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE species IS NOT NULL AND trim(species, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE species = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT species) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'type' AS column_name, CAST(COUNT(*) FILTER (WHERE type IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE type IS NOT NULL AND trim(type, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE type = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT type) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'gender' AS column_name, CAST(COUNT(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE gender IS NOT NULL AND trim(gender, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE gender = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT gender) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'image' AS column_name, CAST(COUNT(*) FILTER (WHERE image IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE image IS NOT NULL AND trim(image, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE image = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT image) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'episode' AS column_name, CAST(COUNT(*) FILTER (WHERE episode IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE episode IS NOT NULL AND trim(episode, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE episode = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT episode) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'url' AS column_name, CAST(COUNT(*) FILTER (WHERE url IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE url IS NOT NULL AND trim(url, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE url = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT url) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'created' AS column_name, CAST(COUNT(*) FILTER (WHERE created IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE created IS NOT NULL AND trim(created, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE created = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT created) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'origin_name' AS column_name, CAST(COUNT(*) FILTER (WHERE origin_name IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE origin_name IS NOT NULL AND trim(origin_name, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE origin_name = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT origin_name) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'origin_url' AS column_name, CAST(COUNT(*) FILTER (WHERE origin_url IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE origin_url IS NOT NULL AND trim(origin_url, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE origin_url = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT origin_url) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'location_name' AS column_name, CAST(COUNT(*) FILTER (WHERE location_name IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE location_name IS NOT NULL AND trim(location_name, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE location_name = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT location_name) AS BIGINT) AS distinct_values
FROM staged_characters
UNION ALL
SELECT 'location_url' AS column_name, CAST(COUNT(*) FILTER (WHERE location_url IS NULL) AS BIGINT) AS null_count,
       CAST(COUNT(*) FILTER (WHERE location_url IS NOT NULL AND trim(location_url, ' ') = '') AS BIGINT) AS blank_count,
       CAST(COUNT(*) FILTER (WHERE location_url = 'unknown') AS BIGINT) AS unknown_count,
       CAST(COUNT(DISTINCT location_url) AS BIGINT) AS distinct_values
FROM staged_characters
