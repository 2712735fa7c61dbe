-- Normalised names with two or more distinct non-blank URLs.
WITH r AS (
    SELECT origin_name AS raw, origin_url AS url FROM staged_characters
    UNION ALL SELECT location_name, location_url FROM staged_characters
), n AS (
    SELECT COALESCE(NULLIF(trim(raw, ' '), ''), 'unknown') AS location_name, NULLIF(trim(url, ' '), '') AS url FROM r
)
SELECT location_name, CAST(COUNT(DISTINCT url) AS INTEGER) AS url_count, MAX(url) AS kept_url,
       CAST(COUNT(*) AS BIGINT) AS occurrences
FROM n GROUP BY location_name HAVING COUNT(DISTINCT url) >= 2
