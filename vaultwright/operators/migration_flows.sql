-- Rows per (origin, current) pair among rows whose locations differ, NULL-safe.
SELECT origin_name AS origin_location, location_name AS current_location, CAST(COUNT(*) AS BIGINT) AS characters
FROM staged_characters
WHERE origin_name IS DISTINCT FROM location_name
GROUP BY origin_name, location_name
