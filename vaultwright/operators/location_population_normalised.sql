-- Origin and current rows per folded location key.
WITH r AS (
    SELECT 'o' AS role, origin_name AS raw FROM staged_characters
    UNION ALL SELECT 'c', location_name FROM staged_characters
), n AS (
    SELECT role, COALESCE(NULLIF(trim(raw, ' '), ''), 'unknown') AS norm FROM r
)
SELECT lower(norm) AS location_key,
       CAST(COUNT(*) FILTER (WHERE role = 'o') AS BIGINT) AS origin_rows,
       CAST(COUNT(*) FILTER (WHERE role = 'c') AS BIGINT) AS current_rows,
       MIN(norm) AS business_key
FROM n GROUP BY lower(norm)
