-- Staged characters, with the spellings that the vault keeps. A version stored with an empty text stands for one with NULL, and
-- the other way round, since both have one fingerprint.
WITH s AS (
    SELECT *, md5(COALESCE(name, '') || '|' || COALESCE(status, '') || '|' || COALESCE(gender, '') || '|' || COALESCE(type, '') || '|' ||
                  COALESCE(image, '') || '|' || COALESCE(url, '') || '|' || COALESCE(created, '') || '|' || COALESCE(episode, '')) AS hd,
           COALESCE(NULLIF(trim(species, ' '), ''), 'unknown') AS sn,
           COALESCE(NULLIF(trim(origin_name, ' '), ''), 'unknown') AS o, COALESCE(NULLIF(trim(location_name, ' '), ''), 'unknown') AS c
    FROM staged_characters
), places AS (
    SELECT lower(name) AS k, min(name) AS name FROM (SELECT o AS name FROM s UNION ALL SELECT c FROM s) GROUP BY 1
), kinds AS (
    SELECT lower(sn) AS k, min(sn) AS name FROM s GROUP BY 1
), place_names AS (
    SELECT k, COALESCE(location_business_key, name) AS name FROM places LEFT JOIN hub_location ON location_hash_key = md5('location|' || k)
), kind_names AS (
    SELECT k, COALESCE(species_business_key, name) AS name FROM kinds LEFT JOIN hub_species ON species_hash_key = md5('species|' || k)
), versions AS (
    SELECT * FROM satellite_character_details
    QUALIFY row_number() OVER (PARTITION BY character_hash_key, hashdiff ORDER BY load_timestamp DESC) = 1
)
SELECT CAST(s.id AS INTEGER) AS character_id,
       CASE WHEN v.hashdiff IS NULL THEN s.name ELSE v.character_name END AS character_name,
       CASE WHEN v.hashdiff IS NULL THEN s.status ELSE v.status END AS status,
       CASE WHEN v.hashdiff IS NULL THEN s.gender ELSE v.gender END AS gender,
       CASE WHEN v.hashdiff IS NULL THEN s.type ELSE v.type END AS type,
       kn.name AS species, po.name AS origin_location, pc.name AS current_location
FROM s JOIN kind_names kn ON kn.k = lower(sn) JOIN place_names po ON po.k = lower(o) JOIN place_names pc ON pc.k = lower(c)
LEFT JOIN versions v ON v.character_hash_key = md5('character|' || CAST(s.id AS VARCHAR)) AND v.hashdiff = s.hd
WHERE s.id IS NOT NULL
