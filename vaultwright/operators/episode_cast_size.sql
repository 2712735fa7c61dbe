-- Rows listing each episode piece (once per row) and distinct ids among them.
WITH p AS (
    SELECT id, unnest(list_distinct(list_filter(string_split(episode, ','), lambda x: x <> ''))) AS episode
    FROM staged_characters WHERE episode IS NOT NULL AND episode <> ''
)
SELECT episode, CAST(COUNT(*) AS BIGINT) AS appearances, CAST(COUNT(DISTINCT id) AS BIGINT) AS characters
FROM p GROUP BY episode
