-- Raw spellings per folded species key.
WITH n AS (
    SELECT species AS raw, COALESCE(NULLIF(trim(species, ' '), ''), 'unknown') AS norm FROM staged_characters
)
SELECT lower(norm) AS species_key,
       CAST(COUNT(DISTINCT raw) + MAX(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS spellings,
       CAST(COUNT(*) AS BIGINT) AS characters, MIN(norm) AS business_key
FROM n GROUP BY lower(norm)
