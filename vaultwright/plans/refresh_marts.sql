-- Rows stored by each of the six marts.
WITH o AS (SELECT origin_name AS n FROM staged_characters GROUP BY origin_name),
c AS (SELECT location_name AS n FROM staged_characters GROUP BY location_name)
SELECT 'character_distribution' AS mart_name,
       (SELECT COUNT(*) FROM (SELECT 1 FROM staged_characters GROUP BY status, species, gender)) AS row_count
UNION ALL SELECT 'location_population', (SELECT COUNT(*) FROM o FULL JOIN c ON o.n = c.n)
UNION ALL SELECT 'species_survival', (SELECT COUNT(DISTINCT species) + MAX(CASE WHEN species IS NULL THEN 1 ELSE 0 END)
                                      FROM staged_characters)
UNION ALL SELECT 'character_migration', (SELECT COUNT(*) FROM staged_characters)
UNION ALL SELECT 'top_locations', (SELECT COUNT(*) FROM o FULL JOIN c ON o.n = c.n)
UNION ALL SELECT 'data_quality', 1
