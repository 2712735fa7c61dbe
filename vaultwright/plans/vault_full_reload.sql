-- Rows stored in each vault table after loading staging into an empty vault.
WITH s AS (
    SELECT *,
           COALESCE(NULLIF(trim(origin_name, ' '), ''), 'unknown') AS o_norm,
           COALESCE(NULLIF(trim(location_name, ' '), ''), 'unknown') AS c_norm,
           COALESCE(NULLIF(trim(species, ' '), ''), 'unknown') AS s_norm
    FROM staged_characters
), places AS (
    SELECT o_norm AS name FROM s UNION ALL SELECT c_norm FROM s
)
SELECT 'hub_character' AS table_name, (SELECT COUNT(DISTINCT id) FROM s) AS row_count
UNION ALL SELECT 'hub_location', (SELECT COUNT(DISTINCT lower(name)) FROM places)
UNION ALL SELECT 'hub_species', (SELECT COUNT(DISTINCT lower(s_norm)) FROM s)
UNION ALL SELECT 'satellite_character_details', (SELECT COUNT(*) FROM s WHERE id IS NOT NULL)
UNION ALL SELECT 'satellite_location_details', (SELECT COUNT(DISTINCT name) FROM places)
UNION ALL SELECT 'link_character_origin', (SELECT COUNT(DISTINCT (id, lower(o_norm))) FROM s WHERE id IS NOT NULL)
UNION ALL SELECT 'link_character_current_location',
    (SELECT COUNT(DISTINCT (id, lower(c_norm))) FROM s WHERE id IS NOT NULL)
UNION ALL SELECT 'link_character_species', (SELECT COUNT(DISTINCT (id, lower(s_norm))) FROM s WHERE id IS NOT NULL)
