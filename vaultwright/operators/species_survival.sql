-- Exact status counts per raw species.
SELECT species,
       CAST(COUNT(*) FILTER (WHERE status = 'Alive') AS INTEGER) AS alive_cnt,
       CAST(COUNT(*) FILTER (WHERE status = 'Dead') AS INTEGER) AS dead_cnt,
       CAST(COUNT(*) FILTER (WHERE status = 'unknown') AS INTEGER) AS unknown_cnt,
       CAST(COUNT(*) AS INTEGER) AS total_cnt
FROM staged_characters
GROUP BY species
