WITH ids AS (SELECT entity_event_id AS id, count(*) AS n FROM entity_extract
             WHERE entity_event_id IS NOT NULL GROUP BY 1),
     nxt AS (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM ids)
SELECT 'duplicate' AS kind, id AS first_id, id AS last_id, n AS rows FROM ids WHERE n > 1
UNION ALL
SELECT 'gap', id + 1, next_id - 1, next_id - id - 1 FROM nxt WHERE next_id > id + 1
