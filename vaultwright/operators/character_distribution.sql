-- Rows per raw (status, species, gender) combination.
SELECT status, species, gender, CAST(COUNT(*) AS INTEGER) AS cnt_characters
FROM staged_characters
GROUP BY status, species, gender
