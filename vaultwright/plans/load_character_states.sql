-- Characters whose staged version, places or species are not those that the vault stored last.
WITH k AS (
    SELECT md5('character|' || CAST(id AS VARCHAR)) AS character_hash_key,
           md5(COALESCE(name, '') || '|' || COALESCE(status, '') || '|' || COALESCE(gender, '') || '|' ||
               COALESCE(type, '') || '|' || COALESCE(image, '') || '|' || COALESCE(url, '') || '|' ||
               COALESCE(created, '') || '|' || COALESCE(episode, '')) AS hd,
           md5('location|' || lower(COALESCE(NULLIF(trim(origin_name, ' '), ''), 'unknown'))) AS o,
           md5('location|' || lower(COALESCE(NULLIF(trim(location_name, ' '), ''), 'unknown'))) AS c,
           md5('species|' || lower(COALESCE(NULLIF(trim(species, ' '), ''), 'unknown'))) AS s
    FROM staged_characters WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY hd, o, c, s) = 1
), parts AS (
    SELECT character_hash_key, 'hd' AS part, hashdiff AS v, load_timestamp FROM satellite_character_details
    UNION ALL SELECT character_hash_key, 'o', location_hash_key, load_timestamp FROM link_character_origin
    UNION ALL SELECT character_hash_key, 'c', location_hash_key, load_timestamp FROM link_character_current_location
    UNION ALL SELECT character_hash_key, 's', species_hash_key, load_timestamp FROM link_character_species
), newest AS (
    SELECT * FROM parts QUALIFY row_number() OVER (PARTITION BY character_hash_key, part ORDER BY load_timestamp DESC, v) = 1
), stored AS (
    SELECT character_hash_key, max(v) FILTER (part = 'hd') AS hd, max(v) FILTER (part = 'o') AS o,
           max(v) FILTER (part = 'c') AS c, max(v) FILTER (part = 's') AS s
    FROM newest GROUP BY character_hash_key
)
SELECT character_hash_key,
       CASE WHEN x.character_hash_key IS NULL THEN 'new' WHEN k.character_hash_key IS NULL THEN 'gone' ELSE 'changed' END AS change,
       k.hd AS hashdiff, k.o AS origin_location_hash_key, k.c AS current_location_hash_key, k.s AS species_hash_key
FROM k FULL JOIN stored x USING (character_hash_key)
WHERE (k.hd, k.o, k.c, k.s) IS DISTINCT FROM (x.hd, x.o, x.c, x.s)
