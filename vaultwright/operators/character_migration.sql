-- Every staging row with its raw locations and a NULL-safe moved flag.
SELECT CAST(id AS INTEGER) AS character_id, name AS character_name,
       origin_name AS origin_location, location_name AS current_location,
       origin_name IS DISTINCT FROM location_name AS is_moved
FROM staged_characters
