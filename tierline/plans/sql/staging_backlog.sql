WITH marks AS (
    SELECT 'stg_customers' AS target_object, 'customer' AS entity_type,
           CAST(COALESCE(MAX(batch_id), 0) AS BIGINT) AS stg_mark
    FROM stg_customers
    UNION ALL
    SELECT 'stg_products', 'product', CAST(COALESCE(MAX(batch_id), 0) AS BIGINT)
    FROM stg_products
)
SELECT m.target_object,
       m.stg_mark,
       CAST(COUNT(e.batch_id) AS BIGINT) AS pending_events,
       CAST(COUNT(DISTINCT e.batch_id) AS BIGINT) AS pending_batches,
       MIN(e.extraction_date) AS oldest_pending_extraction
FROM marks m
LEFT JOIN entity_extract e ON e.entity_type = m.entity_type AND e.batch_id > m.stg_mark
GROUP BY m.target_object, m.stg_mark
