-- Every stored version, its number and the attributes changed since the previous one.
WITH v AS (
    SELECT h.character_business_key AS character_id, s.*,
           ROW_NUMBER() OVER w AS version_no,
           LAG(character_name) OVER w AS p_name, LAG(status) OVER w AS p_status, LAG(gender) OVER w AS p_gender,
           LAG(type) OVER w AS p_type, LAG(image) OVER w AS p_image, LAG(character_url) OVER w AS p_url,
           LAG(created) OVER w AS p_created, LAG(episode) OVER w AS p_episode
    FROM hub_character h JOIN satellite_character_details s ON h.character_hash_key = s.character_hash_key
    WINDOW w AS (PARTITION BY s.character_hash_key ORDER BY s.load_timestamp)
)
SELECT character_id, load_timestamp, CAST(version_no AS INTEGER) AS version_no,
       CASE WHEN version_no > 1 THEN concat_ws(',',
           CASE WHEN character_name IS DISTINCT FROM p_name THEN 'character_name' END,
           CASE WHEN status IS DISTINCT FROM p_status THEN 'status' END,
           CASE WHEN gender IS DISTINCT FROM p_gender THEN 'gender' END,
           CASE WHEN type IS DISTINCT FROM p_type THEN 'type' END,
           CASE WHEN image IS DISTINCT FROM p_image THEN 'image' END,
           CASE WHEN character_url IS DISTINCT FROM p_url THEN 'character_url' END,
           CASE WHEN created IS DISTINCT FROM p_created THEN 'created' END,
           CASE WHEN episode IS DISTINCT FROM p_episode THEN 'episode' END) END AS changed_columns
FROM v
