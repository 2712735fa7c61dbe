-- Rows stored in each vault table.
SELECT 'hub_character' AS table_name, COUNT(*) AS row_count FROM hub_character
UNION ALL SELECT 'hub_location', COUNT(*) FROM hub_location
UNION ALL SELECT 'hub_species', COUNT(*) FROM hub_species
UNION ALL SELECT 'satellite_character_details', COUNT(*) FROM satellite_character_details
UNION ALL SELECT 'satellite_location_details', COUNT(*) FROM satellite_location_details
UNION ALL SELECT 'link_character_origin', COUNT(*) FROM link_character_origin
UNION ALL SELECT 'link_character_current_location', COUNT(*) FROM link_character_current_location
UNION ALL SELECT 'link_character_species', COUNT(*) FROM link_character_species
