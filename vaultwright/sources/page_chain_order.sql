-- Distance of every chosen landing from its feed's seed, walking next cursors one hop at a time.
WITH RECURSIVE p AS (
    SELECT page_id, feed, page_no, request_url, body,
           ROW_NUMBER() OVER (PARTITION BY feed, page_no ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages
), c AS (
    SELECT page_id, feed, request_url,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
                     AND json_type(body, '$.info.next') = 'VARCHAR'
                THEN NULLIF(json_extract_string(body, '$.info.next'), '') END AS next_url
    FROM p WHERE rn = 1
), nxt AS (
    SELECT a.page_id, MIN(b.page_id) AS next_id
    FROM c a LEFT JOIN c b ON b.feed = a.feed AND b.request_url = a.next_url
    GROUP BY a.page_id
), seed AS (
    SELECT MIN(page_id) AS page_id FROM c WHERE request_url = feed GROUP BY feed
), walk(page_id, hop, path) AS (
    SELECT page_id, 0, [page_id] FROM seed
    UNION ALL
    SELECT n.next_id, w.hop + 1, list_append(w.path, n.next_id)
    FROM walk w JOIN nxt n ON n.page_id = w.page_id
    WHERE n.next_id IS NOT NULL AND NOT list_contains(w.path, n.next_id)
), hops AS (
    SELECT page_id, MIN(hop) AS hop FROM walk GROUP BY page_id
), placed AS (
    SELECT c.feed, c.page_id, c.request_url, h.hop FROM c LEFT JOIN hops h ON c.page_id = h.page_id
)
SELECT feed, page_id, request_url, CAST(hop AS INTEGER) AS hop,
       COALESCE(hop = MAX(hop) OVER (PARTITION BY feed), false) AS ends_chain
FROM placed
