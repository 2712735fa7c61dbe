-- Location population with gap-leaving descending ranks of each count.
WITH origins AS (
    SELECT origin_name AS location_name, COUNT(*) AS cnt FROM staged_characters GROUP BY origin_name
), currents AS (
    SELECT location_name, COUNT(*) AS cnt FROM staged_characters GROUP BY location_name
), pop AS (
    SELECT COALESCE(o.location_name, c.location_name) AS location_name,
           COALESCE(o.cnt, 0) AS co, COALESCE(c.cnt, 0) AS cc
    FROM origins o FULL JOIN currents c ON o.location_name = c.location_name
)
SELECT location_name, CAST(co + cc AS INTEGER) AS total_characters,
       CAST(RANK() OVER (ORDER BY co DESC) AS INTEGER) AS top_origin_rank,
       CAST(RANK() OVER (ORDER BY cc DESC) AS INTEGER) AS top_current_rank
FROM pop
