-- Raw spellings per folded location key over both roles.
WITH r AS (
    SELECT origin_name AS raw FROM staged_characters
    UNION ALL SELECT location_name FROM staged_characters
), n AS (
    SELECT raw, COALESCE(NULLIF(trim(raw, ' '), ''), 'unknown') AS norm FROM r
)
SELECT lower(norm) AS location_key,
       CAST(COUNT(DISTINCT raw) + MAX(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS spellings,
       CAST(COUNT(*) AS BIGINT) AS occurrences, MIN(norm) AS business_key
FROM n GROUP BY lower(norm)
