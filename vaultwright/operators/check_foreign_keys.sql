-- Satellite and link rows pointing to no hub row.
SELECT 'satellite_character_details' AS child_table, 'character_hash_key' AS child_column, 'hub_character' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM satellite_character_details c
WHERE c.character_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_character p WHERE p.character_hash_key = c.character_hash_key)
UNION ALL
SELECT 'link_character_origin' AS child_table, 'character_hash_key' AS child_column, 'hub_character' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM link_character_origin c
WHERE c.character_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_character p WHERE p.character_hash_key = c.character_hash_key)
UNION ALL
SELECT 'link_character_current_location' AS child_table, 'character_hash_key' AS child_column, 'hub_character' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM link_character_current_location c
WHERE c.character_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_character p WHERE p.character_hash_key = c.character_hash_key)
UNION ALL
SELECT 'link_character_species' AS child_table, 'character_hash_key' AS child_column, 'hub_character' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM link_character_species c
WHERE c.character_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_character p WHERE p.character_hash_key = c.character_hash_key)
UNION ALL
SELECT 'satellite_location_details' AS child_table, 'location_hash_key' AS child_column, 'hub_location' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM satellite_location_details c
WHERE c.location_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_location p WHERE p.location_hash_key = c.location_hash_key)
UNION ALL
SELECT 'link_character_origin' AS child_table, 'location_hash_key' AS child_column, 'hub_location' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM link_character_origin c
WHERE c.location_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_location p WHERE p.location_hash_key = c.location_hash_key)
UNION ALL
SELECT 'link_character_current_location' AS child_table, 'location_hash_key' AS child_column, 'hub_location' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM link_character_current_location c
WHERE c.location_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_location p WHERE p.location_hash_key = c.location_hash_key)
UNION ALL
SELECT 'link_character_species' AS child_table, 'species_hash_key' AS child_column, 'hub_species' AS parent_table,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows
FROM link_character_species c
WHERE c.species_hash_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM hub_species p WHERE p.species_hash_key = c.species_hash_key)
