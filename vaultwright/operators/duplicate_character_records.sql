-- Ids on two or more rows and their distinct full rows.
WITH d AS (
    SELECT id, COUNT(*) AS n FROM staged_characters WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
), v AS (
    SELECT id, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM staged_characters WHERE id IS NOT NULL) GROUP BY id
)
SELECT d.id, CAST(d.n AS INTEGER) AS row_count, CAST(v.variants AS INTEGER) AS variants
FROM d JOIN v ON d.id = v.id
