-- Each character's version valid on 2024-07-01 00:00:00.
WITH v AS (
    SELECT h.character_business_key AS character_id, s.*,
           ROW_NUMBER() OVER (PARTITION BY s.character_hash_key ORDER BY s.load_timestamp DESC) AS rn
    FROM hub_character h JOIN satellite_character_details s ON h.character_hash_key = s.character_hash_key
    WHERE s.load_timestamp <= TIMESTAMP '2024-07-01 00:00:00'
)
SELECT character_id, load_timestamp AS valid_from, character_name, status, gender FROM v WHERE rn = 1
