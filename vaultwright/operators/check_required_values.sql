-- NULLs in each required vault column.
SELECT 'hub_character' AS table_name, 'character_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_hash_key IS NULL) AS BIGINT) AS null_count FROM hub_character
UNION ALL
SELECT 'hub_character' AS table_name, 'character_business_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_business_key IS NULL) AS BIGINT) AS null_count FROM hub_character
UNION ALL
SELECT 'hub_character' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM hub_character
UNION ALL
SELECT 'hub_character' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM hub_character
UNION ALL
SELECT 'hub_location' AS table_name, 'location_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE location_hash_key IS NULL) AS BIGINT) AS null_count FROM hub_location
UNION ALL
SELECT 'hub_location' AS table_name, 'location_business_key' AS column_name, CAST(COUNT(*) FILTER (WHERE location_business_key IS NULL) AS BIGINT) AS null_count FROM hub_location
UNION ALL
SELECT 'hub_location' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM hub_location
UNION ALL
SELECT 'hub_location' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM hub_location
UNION ALL
SELECT 'hub_species' AS table_name, 'species_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE species_hash_key IS NULL) AS BIGINT) AS null_count FROM hub_species
UNION ALL
SELECT 'hub_species' AS table_name, 'species_business_key' AS column_name, CAST(COUNT(*) FILTER (WHERE species_business_key IS NULL) AS BIGINT) AS null_count FROM hub_species
UNION ALL
SELECT 'hub_species' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM hub_species
UNION ALL
SELECT 'hub_species' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM hub_species
UNION ALL
SELECT 'link_character_origin' AS table_name, 'character_origin_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_origin_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_origin
UNION ALL
SELECT 'link_character_origin' AS table_name, 'character_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_origin
UNION ALL
SELECT 'link_character_origin' AS table_name, 'location_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE location_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_origin
UNION ALL
SELECT 'link_character_origin' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM link_character_origin
UNION ALL
SELECT 'link_character_origin' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM link_character_origin
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'character_current_location_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_current_location_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_current_location
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'character_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_current_location
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'location_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE location_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_current_location
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM link_character_current_location
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM link_character_current_location
UNION ALL
SELECT 'link_character_species' AS table_name, 'character_species_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_species_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_species
UNION ALL
SELECT 'link_character_species' AS table_name, 'character_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_species
UNION ALL
SELECT 'link_character_species' AS table_name, 'species_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE species_hash_key IS NULL) AS BIGINT) AS null_count FROM link_character_species
UNION ALL
SELECT 'link_character_species' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM link_character_species
UNION ALL
SELECT 'link_character_species' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM link_character_species
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'character_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE character_hash_key IS NULL) AS BIGINT) AS null_count FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'hashdiff' AS column_name, CAST(COUNT(*) FILTER (WHERE hashdiff IS NULL) AS BIGINT) AS null_count FROM satellite_character_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'location_hash_key' AS column_name, CAST(COUNT(*) FILTER (WHERE location_hash_key IS NULL) AS BIGINT) AS null_count FROM satellite_location_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'load_timestamp' AS column_name, CAST(COUNT(*) FILTER (WHERE load_timestamp IS NULL) AS BIGINT) AS null_count FROM satellite_location_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'record_source' AS column_name, CAST(COUNT(*) FILTER (WHERE record_source IS NULL) AS BIGINT) AS null_count FROM satellite_location_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'hashdiff' AS column_name, CAST(COUNT(*) FILTER (WHERE hashdiff IS NULL) AS BIGINT) AS null_count FROM satellite_location_details
