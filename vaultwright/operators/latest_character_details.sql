-- Each hub character's newest stored version.
WITH v AS (
    SELECT h.character_business_key AS character_id, s.*,
           ROW_NUMBER() OVER (PARTITION BY s.character_hash_key ORDER BY s.load_timestamp DESC) AS rn
    FROM hub_character h JOIN satellite_character_details s ON h.character_hash_key = s.character_hash_key
)
SELECT character_id, load_timestamp, character_name, status, gender, type, image, character_url, created, episode
FROM v WHERE rn = 1
