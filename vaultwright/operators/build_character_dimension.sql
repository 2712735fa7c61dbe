WITH changes AS (
    SELECT character_hash_key, load_timestamp FROM satellite_character_details
    UNION SELECT character_hash_key, load_timestamp FROM link_character_origin
    UNION SELECT character_hash_key, load_timestamp FROM link_character_current_location
    UNION SELECT character_hash_key, load_timestamp FROM link_character_species
), periods AS (
    SELECT h.character_business_key AS character_id, c.character_hash_key, c.load_timestamp AS valid_from,
           lead(c.load_timestamp) OVER (PARTITION BY c.character_hash_key ORDER BY c.load_timestamp) AS valid_to
    FROM changes c JOIN hub_character h USING (character_hash_key)
), versions AS (
    SELECT p.character_id, p.valid_from, s.character_name, s.status, s.gender, s.type
    FROM periods p JOIN satellite_character_details s ON s.character_hash_key = p.character_hash_key AND s.load_timestamp <= p.valid_from
    QUALIFY row_number() OVER (PARTITION BY p.character_id, p.valid_from ORDER BY s.load_timestamp DESC) = 1
), origins AS (
    SELECT p.character_id, p.valid_from, h.location_business_key AS name
    FROM periods p JOIN link_character_origin l ON l.character_hash_key = p.character_hash_key AND l.load_timestamp <= p.valid_from
    LEFT JOIN hub_location h ON h.location_hash_key = l.location_hash_key
    QUALIFY row_number() OVER (PARTITION BY p.character_id, p.valid_from ORDER BY l.load_timestamp DESC, l.character_origin_hash_key) = 1
), currents AS (
    SELECT p.character_id, p.valid_from, h.location_business_key AS name
    FROM periods p JOIN link_character_current_location l ON l.character_hash_key = p.character_hash_key AND l.load_timestamp <= p.valid_from
    LEFT JOIN hub_location h ON h.location_hash_key = l.location_hash_key
    QUALIFY row_number() OVER (PARTITION BY p.character_id, p.valid_from ORDER BY l.load_timestamp DESC, l.character_current_location_hash_key) = 1
), kinds AS (
    SELECT p.character_id, p.valid_from, h.species_business_key AS name
    FROM periods p JOIN link_character_species l ON l.character_hash_key = p.character_hash_key AND l.load_timestamp <= p.valid_from
    LEFT JOIN hub_species h ON h.species_hash_key = l.species_hash_key
    QUALIFY row_number() OVER (PARTITION BY p.character_id, p.valid_from ORDER BY l.load_timestamp DESC, l.character_species_hash_key) = 1
)
SELECT p.character_id, p.valid_from, p.valid_to, v.character_name, v.status, v.gender, v.type,
       k.name AS species, o.name AS origin_location, c.name AS current_location
FROM periods p
LEFT JOIN versions v USING (character_id, valid_from)
LEFT JOIN kinds k USING (character_id, valid_from)
LEFT JOIN origins o USING (character_id, valid_from)
LEFT JOIN currents c USING (character_id, valid_from)
