-- Hub characters missing a satellite version or a link of some kind.
SELECT h.character_business_key AS character_id, 'satellite_character_details' AS missing_in, h.load_timestamp AS hub_loaded_at
FROM hub_character h
WHERE NOT EXISTS (SELECT 1 FROM satellite_character_details x WHERE x.character_hash_key = h.character_hash_key)
UNION ALL
SELECT h.character_business_key AS character_id, 'link_character_origin' AS missing_in, h.load_timestamp AS hub_loaded_at
FROM hub_character h
WHERE NOT EXISTS (SELECT 1 FROM link_character_origin x WHERE x.character_hash_key = h.character_hash_key)
UNION ALL
SELECT h.character_business_key AS character_id, 'link_character_current_location' AS missing_in, h.load_timestamp AS hub_loaded_at
FROM hub_character h
WHERE NOT EXISTS (SELECT 1 FROM link_character_current_location x WHERE x.character_hash_key = h.character_hash_key)
UNION ALL
SELECT h.character_business_key AS character_id, 'link_character_species' AS missing_in, h.load_timestamp AS hub_loaded_at
FROM hub_character h
WHERE NOT EXISTS (SELECT 1 FROM link_character_species x WHERE x.character_hash_key = h.character_hash_key)
