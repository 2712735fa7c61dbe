-- Characters with two or more current-location links.
WITH l AS (
    SELECT k.character_hash_key, k.load_timestamp, hl.location_business_key
    FROM link_character_current_location k
    LEFT JOIN hub_location hl ON k.location_hash_key = hl.location_hash_key
), g AS (
    SELECT character_hash_key, COUNT(*) AS location_count, MIN(load_timestamp) AS first_linked_at,
           MAX(load_timestamp) AS last_linked_at,
           list_sort(list(location_business_key) FILTER (WHERE location_business_key IS NOT NULL)) AS locations
    FROM l GROUP BY character_hash_key HAVING COUNT(*) >= 2
)
SELECT h.character_business_key AS character_id, CAST(g.location_count AS INTEGER) AS location_count,
       g.first_linked_at, g.last_linked_at, COALESCE(g.locations, []) AS locations
FROM hub_character h JOIN g ON h.character_hash_key = g.character_hash_key
