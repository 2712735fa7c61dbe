-- Rows and distinct record sources per (table, load time).
SELECT 'hub_character' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM hub_character GROUP BY load_timestamp
UNION ALL
SELECT 'hub_location' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM hub_location GROUP BY load_timestamp
UNION ALL
SELECT 'hub_species' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM hub_species GROUP BY load_timestamp
UNION ALL
SELECT 'satellite_character_details' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM satellite_character_details GROUP BY load_timestamp
UNION ALL
SELECT 'satellite_location_details' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM satellite_location_details GROUP BY load_timestamp
UNION ALL
SELECT 'link_character_origin' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM link_character_origin GROUP BY load_timestamp
UNION ALL
SELECT 'link_character_current_location' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM link_character_current_location GROUP BY load_timestamp
UNION ALL
SELECT 'link_character_species' AS table_name, load_timestamp, COUNT(*) AS row_count,
       CAST(COUNT(DISTINCT record_source) AS INTEGER) AS record_sources
FROM link_character_species GROUP BY load_timestamp
