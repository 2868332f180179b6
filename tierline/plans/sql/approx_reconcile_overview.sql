SELECT 'stg_customers' AS target_object,
       CAST((SELECT count(DISTINCT batch_id) FROM entity_extract WHERE entity_type = 'customer') AS DOUBLE) AS raw_batch_id_count,
       CAST((SELECT count(DISTINCT batch_id) FROM stg_customers) AS DOUBLE) AS stg_batch_id_count,
       (SELECT count(entity_event_id) FROM entity_extract WHERE entity_type = 'customer') AS raw_records_count,
       (SELECT count(entity_event_id) FROM stg_customers) AS stg_records_count
UNION ALL
SELECT 'stg_products',
       CAST((SELECT count(DISTINCT batch_id) FROM entity_extract WHERE entity_type = 'product') AS DOUBLE),
       CAST((SELECT count(DISTINCT batch_id) FROM stg_products) AS DOUBLE),
       (SELECT count(entity_event_id) FROM entity_extract WHERE entity_type = 'product'),
       (SELECT count(entity_event_id) FROM stg_products)
