-- Origin and current counts per raw location name; NULL names never match.
WITH origins AS (
    SELECT origin_name AS location_name, COUNT(*) AS cnt FROM staged_characters GROUP BY origin_name
), currents AS (
    SELECT location_name, COUNT(*) AS cnt FROM staged_characters GROUP BY location_name
)
SELECT COALESCE(o.location_name, c.location_name) AS location_name,
       CAST(COALESCE(o.cnt, 0) AS INTEGER) AS cnt_origin_characters,
       CAST(COALESCE(c.cnt, 0) AS INTEGER) AS cnt_current_characters
FROM origins o FULL JOIN currents c ON o.location_name = c.location_name
