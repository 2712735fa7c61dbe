-- Staging values that would make a load into an empty vault fail.
WITH roles AS (
    SELECT COALESCE(NULLIF(trim(origin_name, ' '), ''), 'unknown') AS norm, NULLIF(trim(origin_url, ' '), '') AS url
    FROM staged_characters
    UNION ALL
    SELECT COALESCE(NULLIF(trim(location_name, ' '), ''), 'unknown'), NULLIF(trim(location_url, ' '), '')
    FROM staged_characters
), keyed AS (
    SELECT * FROM staged_characters WHERE id IS NOT NULL
), long_values AS (
    SELECT 'character_name' AS subject, COUNT(*) FILTER (WHERE length(rtrim(name, ' ')) > 255) AS n FROM keyed
    UNION ALL SELECT 'status', COUNT(*) FILTER (WHERE length(rtrim(status, ' ')) > 100) FROM keyed
    UNION ALL SELECT 'gender', COUNT(*) FILTER (WHERE length(rtrim(gender, ' ')) > 100) FROM keyed
    UNION ALL SELECT 'type', COUNT(*) FILTER (WHERE length(rtrim(type, ' ')) > 255) FROM keyed
    UNION ALL SELECT 'image', COUNT(*) FILTER (WHERE length(rtrim(image, ' ')) > 500) FROM keyed
    UNION ALL SELECT 'character_url', COUNT(*) FILTER (WHERE length(rtrim(url, ' ')) > 500) FROM keyed
    UNION ALL SELECT 'created', COUNT(*) FILTER (WHERE length(rtrim(created, ' ')) > 100) FROM keyed
    UNION ALL SELECT 'location_business_key', COUNT(*) FILTER (WHERE length(rtrim(norm, ' ')) > 255) FROM roles
    UNION ALL SELECT 'location_name', COUNT(*) FILTER (WHERE length(rtrim(norm, ' ')) > 255) FROM roles
    UNION ALL SELECT 'location_url', COUNT(*) FILTER (WHERE length(rtrim(url, ' ')) > 500)
        FROM roles JOIN (SELECT norm, max(url) AS url FROM roles GROUP BY norm) USING (norm, url)
    UNION ALL SELECT 'species_business_key',
        COUNT(*) FILTER (WHERE length(COALESCE(NULLIF(trim(species, ' '), ''), 'unknown')) > 255) FROM staged_characters
)
SELECT 'duplicate_id' AS blocker, CAST(id AS VARCHAR) AS subject, CAST(COUNT(*) AS BIGINT) AS row_count
FROM staged_characters WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'location_case_variant', lower(norm), CAST(COUNT(*) AS BIGINT)
FROM roles GROUP BY lower(norm) HAVING COUNT(DISTINCT norm) >= 2
UNION ALL
SELECT 'too_long', subject, CAST(n AS BIGINT) FROM long_values WHERE n > 0
UNION ALL
SELECT 'id_out_of_range', CAST(id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM staged_characters WHERE id < -2147483648 OR id > 2147483647 GROUP BY id
