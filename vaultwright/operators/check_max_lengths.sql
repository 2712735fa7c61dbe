-- Values longer than their varchar limit once trailing spaces are cut.
SELECT 'hub_character' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM hub_character
UNION ALL
SELECT 'hub_location' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM hub_location
UNION ALL
SELECT 'hub_species' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM hub_species
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM satellite_location_details
UNION ALL
SELECT 'link_character_origin' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM link_character_origin
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM link_character_current_location
UNION ALL
SELECT 'link_character_species' AS table_name, 'record_source' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(record_source, ' ')) > 100) AS BIGINT) AS violations FROM link_character_species
UNION ALL
SELECT 'hub_location' AS table_name, 'location_business_key' AS column_name, 255 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(location_business_key, ' ')) > 255) AS BIGINT) AS violations FROM hub_location
UNION ALL
SELECT 'hub_species' AS table_name, 'species_business_key' AS column_name, 255 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(species_business_key, ' ')) > 255) AS BIGINT) AS violations FROM hub_species
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'character_name' AS column_name, 255 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(character_name, ' ')) > 255) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'status' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(status, ' ')) > 100) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'gender' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(gender, ' ')) > 100) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'type' AS column_name, 255 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(type, ' ')) > 255) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'image' AS column_name, 500 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(image, ' ')) > 500) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'character_url' AS column_name, 500 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(character_url, ' ')) > 500) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'created' AS column_name, 100 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(created, ' ')) > 100) AS BIGINT) AS violations FROM satellite_character_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'location_name' AS column_name, 255 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(location_name, ' ')) > 255) AS BIGINT) AS violations FROM satellite_location_details
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'location_url' AS column_name, 500 AS max_length,
       CAST(COUNT(*) FILTER (WHERE length(rtrim(location_url, ' ')) > 500) AS BIGINT) AS violations FROM satellite_location_details
