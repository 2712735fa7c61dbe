WITH loads AS (
    SELECT 'hub_character' AS table_name, load_timestamp FROM hub_character
    UNION ALL SELECT 'hub_location', load_timestamp FROM hub_location
    UNION ALL SELECT 'hub_species', load_timestamp FROM hub_species
    UNION ALL SELECT 'satellite_character_details', load_timestamp FROM satellite_character_details
    UNION ALL SELECT 'satellite_location_details', load_timestamp FROM satellite_location_details
    UNION ALL SELECT 'link_character_origin', load_timestamp FROM link_character_origin
    UNION ALL SELECT 'link_character_current_location', load_timestamp FROM link_character_current_location
    UNION ALL SELECT 'link_character_species', load_timestamp FROM link_character_species
)
SELECT table_name, count(*) FILTER (WHERE load_timestamp > TIMESTAMP '2024-06-01 02:00:00') AS rows_removed,
       count(*) FILTER (WHERE load_timestamp <= TIMESTAMP '2024-06-01 02:00:00') AS row_count
FROM loads GROUP BY table_name
