-- Every vault hash key and the character fingerprint per staging row.
WITH k AS (
    SELECT *,
           lower(COALESCE(NULLIF(trim(origin_name, ' '), ''), 'unknown')) AS ok,
           lower(COALESCE(NULLIF(trim(location_name, ' '), ''), 'unknown')) AS ck,
           lower(COALESCE(NULLIF(trim(species, ' '), ''), 'unknown')) AS sk
    FROM staged_characters
)
SELECT id,
       md5('character|' || CAST(id AS VARCHAR)) AS character_hash_key,
       md5('location|' || ok) AS origin_location_hash_key,
       md5('location|' || ck) AS current_location_hash_key,
       md5('species|' || sk) AS species_hash_key,
       md5('character_origin|' || CAST(id AS VARCHAR) || '|' || ok) AS origin_link_hash_key,
       md5('character_current_location|' || CAST(id AS VARCHAR) || '|' || ck) AS current_link_hash_key,
       md5('character_species|' || CAST(id AS VARCHAR) || '|' || sk) AS species_link_hash_key,
       CASE WHEN id IS NOT NULL THEN md5(COALESCE(name, '') || '|' || COALESCE(status, '') || '|' ||
           COALESCE(gender, '') || '|' || COALESCE(type, '') || '|' || COALESCE(image, '') || '|' ||
           COALESCE(url, '') || '|' || COALESCE(created, '') || '|' || COALESCE(episode, '')) END
           AS character_hashdiff
FROM k
