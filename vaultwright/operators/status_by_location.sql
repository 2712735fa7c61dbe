-- Exact status counts per raw current location.
SELECT location_name,
       CAST(COUNT(*) FILTER (WHERE status = 'Alive') AS BIGINT) AS alive_cnt,
       CAST(COUNT(*) FILTER (WHERE status = 'Dead') AS BIGINT) AS dead_cnt,
       CAST(COUNT(*) FILTER (WHERE status = 'unknown') AS BIGINT) AS unknown_cnt,
       CAST(COUNT(*) AS BIGINT) AS total_cnt
FROM staged_characters
GROUP BY location_name
