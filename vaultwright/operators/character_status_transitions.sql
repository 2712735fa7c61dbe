-- Status changes between consecutive stored versions of each hub character.
WITH v AS (
    SELECT s.character_hash_key, s.status,
           LAG(s.status) OVER (PARTITION BY s.character_hash_key ORDER BY s.load_timestamp) AS from_status,
           ROW_NUMBER() OVER (PARTITION BY s.character_hash_key ORDER BY s.load_timestamp) AS n
    FROM hub_character h JOIN satellite_character_details s ON h.character_hash_key = s.character_hash_key
)
SELECT from_status, status AS to_status, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT character_hash_key) AS BIGINT) AS characters
FROM v WHERE n > 1 AND from_status IS DISTINCT FROM status
GROUP BY from_status, status
