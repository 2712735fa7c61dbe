-- Each character as new, changed, unchanged or absent against the stored versions.
WITH rows AS (
    SELECT id, md5('character|' || CAST(id AS VARCHAR)) AS chk,
           md5(COALESCE(name, '') || '|' || COALESCE(status, '') || '|' || COALESCE(gender, '') || '|' ||
               COALESCE(type, '') || '|' || COALESCE(image, '') || '|' || COALESCE(url, '') || '|' ||
               COALESCE(created, '') || '|' || COALESCE(episode, '')) AS hd
    FROM staged_characters WHERE id IS NOT NULL
), per_id AS (
    SELECT r.id, r.chk,
           BOOL_AND(EXISTS (SELECT 1 FROM satellite_character_details s
                            WHERE s.character_hash_key = r.chk AND s.hashdiff = r.hd)) AS all_stored
    FROM rows r GROUP BY r.id, r.chk
)
SELECT CAST(COALESCE(p.id, h.character_business_key) AS BIGINT) AS character_id,
       CASE WHEN p.id IS NULL THEN 'absent' WHEN h.character_hash_key IS NULL THEN 'new'
            WHEN p.all_stored THEN 'unchanged' ELSE 'changed' END AS change_kind
FROM per_id p FULL JOIN hub_character h ON p.chk = h.character_hash_key
