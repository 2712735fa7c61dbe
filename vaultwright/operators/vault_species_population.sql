-- Per hub species: distinct linked hub characters and their link rows.
WITH l AS (
    SELECT k.species_hash_key, k.character_hash_key FROM link_character_species k
    WHERE EXISTS (SELECT 1 FROM hub_character h WHERE h.character_hash_key = k.character_hash_key)
)
SELECT s.species_business_key,
       CAST(COUNT(DISTINCT l.character_hash_key) AS BIGINT) AS characters,
       CAST(COUNT(l.character_hash_key) AS BIGINT) AS links
FROM hub_species s LEFT JOIN l ON s.species_hash_key = l.species_hash_key
GROUP BY s.species_hash_key, s.species_business_key
