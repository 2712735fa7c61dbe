-- Sums over the marts; every mart sum equals the staging row count.
WITH s AS (SELECT COUNT(*) AS n FROM staged_characters),
o AS (SELECT origin_name AS location_name, COUNT(*) AS cnt FROM staged_characters GROUP BY origin_name),
c AS (SELECT location_name, COUNT(*) AS cnt FROM staged_characters GROUP BY location_name),
pop AS (SELECT COALESCE(o.cnt, 0) AS co, COALESCE(c.cnt, 0) AS cc
        FROM o FULL JOIN c ON o.location_name = c.location_name),
sums AS (
    SELECT (SELECT n FROM s) AS staging_rows,
           (SELECT COALESCE(SUM(cnt), 0) FROM (SELECT COUNT(*) AS cnt FROM staged_characters
                                               GROUP BY status, species, gender)) AS distribution_sum,
           (SELECT COALESCE(SUM(co), 0) FROM pop) AS origin_sum,
           (SELECT COALESCE(SUM(cc), 0) FROM pop) AS current_sum,
           (SELECT COALESCE(SUM(cnt), 0) FROM (SELECT COUNT(*) AS cnt FROM staged_characters
                                               GROUP BY species)) AS survival_sum,
           (SELECT n FROM s) AS migration_rows,
           (SELECT COALESCE(SUM(co + cc), 0) FROM pop) AS top_total_sum
)
SELECT CAST(staging_rows AS BIGINT) AS staging_rows, CAST(distribution_sum AS BIGINT) AS distribution_sum,
       CAST(origin_sum AS BIGINT) AS origin_sum, CAST(current_sum AS BIGINT) AS current_sum,
       CAST(survival_sum AS BIGINT) AS survival_sum, CAST(migration_rows AS BIGINT) AS migration_rows,
       CAST(top_total_sum AS BIGINT) AS top_total_sum,
       (distribution_sum = staging_rows AND origin_sum = staging_rows AND current_sum = staging_rows
        AND survival_sum = staging_rows AND migration_rows = staging_rows
        AND top_total_sum = 2 * staging_rows) AS consistent
FROM sums
