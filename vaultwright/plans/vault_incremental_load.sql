-- Rows each table receives from loading staging into the delivered vault, and the rows stored after.
WITH s AS (
    SELECT *,
           md5('character|' || CAST(id AS VARCHAR)) AS chk,
           COALESCE(NULLIF(trim(origin_name, ' '), ''), 'unknown') AS o_norm,
           COALESCE(NULLIF(trim(location_name, ' '), ''), 'unknown') AS c_norm,
           COALESCE(NULLIF(trim(species, ' '), ''), 'unknown') AS s_norm,
           md5(COALESCE(name, '') || '|' || COALESCE(status, '') || '|' || COALESCE(gender, '') || '|' ||
               COALESCE(type, '') || '|' || COALESCE(image, '') || '|' || COALESCE(url, '') || '|' ||
               COALESCE(created, '') || '|' || COALESCE(episode, '')) AS hd
    FROM staged_characters
), places AS (
    SELECT o_norm AS name, NULLIF(trim(origin_url, ' '), '') AS url FROM s
    UNION ALL SELECT c_norm, NULLIF(trim(location_url, ' '), '') FROM s
), place_versions AS (
    SELECT md5('location|' || lower(name)) AS h, md5(name || '|' || COALESCE(MAX(url), '')) AS hd
    FROM places GROUP BY name
), added AS (
    SELECT 'hub_character' AS table_name, COUNT(DISTINCT chk) AS n FROM s
    WHERE id IS NOT NULL AND chk NOT IN (SELECT character_hash_key FROM hub_character)
    UNION ALL
    SELECT 'hub_location', COUNT(DISTINCT h) FROM (SELECT md5('location|' || lower(name)) AS h FROM places)
    WHERE h NOT IN (SELECT location_hash_key FROM hub_location)
    UNION ALL
    SELECT 'hub_species', COUNT(DISTINCT h) FROM (SELECT md5('species|' || lower(s_norm)) AS h FROM s)
    WHERE h NOT IN (SELECT species_hash_key FROM hub_species)
    UNION ALL
    SELECT 'satellite_character_details', COUNT(*) FROM s
    WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM satellite_character_details x
                                         WHERE x.character_hash_key = s.chk AND x.hashdiff = s.hd)
    UNION ALL
    SELECT 'satellite_location_details', COUNT(*) FROM place_versions p
    WHERE NOT EXISTS (SELECT 1 FROM satellite_location_details x WHERE x.location_hash_key = p.h AND x.hashdiff = p.hd)
    UNION ALL
    SELECT 'link_character_origin', COUNT(DISTINCT h) FROM (
        SELECT md5('character_origin|' || CAST(id AS VARCHAR) || '|' || lower(o_norm)) AS h FROM s WHERE id IS NOT NULL)
    WHERE h NOT IN (SELECT character_origin_hash_key FROM link_character_origin)
    UNION ALL
    SELECT 'link_character_current_location', COUNT(DISTINCT h) FROM (
        SELECT md5('character_current_location|' || CAST(id AS VARCHAR) || '|' || lower(c_norm)) AS h
        FROM s WHERE id IS NOT NULL)
    WHERE h NOT IN (SELECT character_current_location_hash_key FROM link_character_current_location)
    UNION ALL
    SELECT 'link_character_species', COUNT(DISTINCT h) FROM (
        SELECT md5('character_species|' || CAST(id AS VARCHAR) || '|' || lower(s_norm)) AS h FROM s WHERE id IS NOT NULL)
    WHERE h NOT IN (SELECT character_species_hash_key FROM link_character_species)
), stored AS (
    SELECT 'hub_character' AS table_name, COUNT(*) AS n FROM hub_character
    UNION ALL SELECT 'hub_location', COUNT(*) FROM hub_location
    UNION ALL SELECT 'hub_species', COUNT(*) FROM hub_species
    UNION ALL SELECT 'satellite_character_details', COUNT(*) FROM satellite_character_details
    UNION ALL SELECT 'satellite_location_details', COUNT(*) FROM satellite_location_details
    UNION ALL SELECT 'link_character_origin', COUNT(*) FROM link_character_origin
    UNION ALL SELECT 'link_character_current_location', COUNT(*) FROM link_character_current_location
    UNION ALL SELECT 'link_character_species', COUNT(*) FROM link_character_species
)
SELECT a.table_name, CAST(a.n AS BIGINT) AS rows_added, CAST(a.n + st.n AS BIGINT) AS row_count
FROM added a JOIN stored st ON a.table_name = st.table_name
