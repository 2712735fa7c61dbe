-- Duplicated values of each declared primary or unique key.
SELECT 'hub_character' AS table_name, 'character_hash_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT character_hash_key, COUNT(*) AS n FROM hub_character WHERE character_hash_key IS NOT NULL GROUP BY character_hash_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hub_character' AS table_name, 'character_business_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT character_business_key, COUNT(*) AS n FROM hub_character WHERE character_business_key IS NOT NULL GROUP BY character_business_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hub_location' AS table_name, 'location_hash_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT location_hash_key, COUNT(*) AS n FROM hub_location WHERE location_hash_key IS NOT NULL GROUP BY location_hash_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hub_location' AS table_name, 'location_business_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT location_business_key, COUNT(*) AS n FROM hub_location WHERE location_business_key IS NOT NULL GROUP BY location_business_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hub_species' AS table_name, 'species_hash_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT species_hash_key, COUNT(*) AS n FROM hub_species WHERE species_hash_key IS NOT NULL GROUP BY species_hash_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'hub_species' AS table_name, 'species_business_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT species_business_key, COUNT(*) AS n FROM hub_species WHERE species_business_key IS NOT NULL GROUP BY species_business_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'satellite_character_details' AS table_name, 'character_hash_key,load_timestamp' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT character_hash_key, load_timestamp, COUNT(*) AS n FROM satellite_character_details WHERE character_hash_key IS NOT NULL AND load_timestamp IS NOT NULL GROUP BY character_hash_key, load_timestamp HAVING COUNT(*) > 1)
UNION ALL
SELECT 'satellite_location_details' AS table_name, 'location_hash_key,load_timestamp' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT location_hash_key, load_timestamp, COUNT(*) AS n FROM satellite_location_details WHERE location_hash_key IS NOT NULL AND load_timestamp IS NOT NULL GROUP BY location_hash_key, load_timestamp HAVING COUNT(*) > 1)
UNION ALL
SELECT 'link_character_origin' AS table_name, 'character_origin_hash_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT character_origin_hash_key, COUNT(*) AS n FROM link_character_origin WHERE character_origin_hash_key IS NOT NULL GROUP BY character_origin_hash_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'link_character_current_location' AS table_name, 'character_current_location_hash_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT character_current_location_hash_key, COUNT(*) AS n FROM link_character_current_location WHERE character_current_location_hash_key IS NOT NULL GROUP BY character_current_location_hash_key HAVING COUNT(*) > 1)
UNION ALL
SELECT 'link_character_species' AS table_name, 'character_species_hash_key' AS key_columns,
       CAST(COUNT(*) AS BIGINT) AS duplicate_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS excess_rows
FROM (SELECT character_species_hash_key, COUNT(*) AS n FROM link_character_species WHERE character_species_hash_key IS NOT NULL GROUP BY character_species_hash_key HAVING COUNT(*) > 1)
