WITH hubs_and_satellites AS (
    SELECT 'hub_character' AS table_name, 'character_hash_key' AS column_name, character_hash_key AS stored,
           md5('character|' || character_business_key) AS computed FROM hub_character
    UNION ALL SELECT 'hub_location', 'location_hash_key', location_hash_key, md5('location|' || lower(location_business_key)) FROM hub_location
    UNION ALL SELECT 'hub_species', 'species_hash_key', species_hash_key, md5('species|' || lower(species_business_key)) FROM hub_species
    UNION ALL SELECT 'satellite_character_details', 'hashdiff', hashdiff,
           md5(coalesce(character_name, '') || '|' || coalesce(status, '') || '|' || coalesce(gender, '') || '|' || coalesce(type, '') || '|'
               || coalesce(image, '') || '|' || coalesce(character_url, '') || '|' || coalesce(created, '') || '|' || coalesce(episode, ''))
           FROM satellite_character_details
    UNION ALL SELECT 'satellite_location_details', 'hashdiff', hashdiff, md5(coalesce(location_name, '') || '|' || coalesce(location_url, ''))
           FROM satellite_location_details
), links AS (
    SELECT 'link_character_origin' AS table_name, 'character_origin_hash_key' AS column_name, l.character_origin_hash_key AS stored,
           md5('character_origin|' || c.character_business_key || '|' || lower(h.location_business_key)) AS computed
    FROM link_character_origin l LEFT JOIN hub_character c USING (character_hash_key) LEFT JOIN hub_location h USING (location_hash_key)
    UNION ALL
    SELECT 'link_character_current_location', 'character_current_location_hash_key', l.character_current_location_hash_key,
           md5('character_current_location|' || c.character_business_key || '|' || lower(h.location_business_key))
    FROM link_character_current_location l LEFT JOIN hub_character c USING (character_hash_key) LEFT JOIN hub_location h USING (location_hash_key)
    UNION ALL
    SELECT 'link_character_species', 'character_species_hash_key', l.character_species_hash_key,
           md5('character_species|' || c.character_business_key || '|' || lower(h.species_business_key))
    FROM link_character_species l LEFT JOIN hub_character c USING (character_hash_key) LEFT JOIN hub_species h USING (species_hash_key)
)
SELECT table_name, column_name, count(computed) AS rows_checked, count(*) FILTER (WHERE computed <> stored) AS mismatches,
       count(*) FILTER (WHERE computed IS NULL) AS unresolved
FROM (SELECT * FROM hubs_and_satellites UNION ALL SELECT * FROM links)
GROUP BY ALL
