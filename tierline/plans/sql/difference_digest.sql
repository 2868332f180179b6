WITH r AS (SELECT DISTINCT 'stg_' || entity_type || 's' AS target_object, entity_event_id FROM entity_extract WHERE entity_type IN ('customer', 'product')),
s AS (SELECT 'stg_customers' AS target_object, entity_event_id FROM stg_customers UNION SELECT 'stg_products', entity_event_id FROM stg_products)
SELECT *, 'raw' AS held_by FROM (FROM r EXCEPT FROM s) UNION ALL SELECT *, 'staging' FROM (FROM s EXCEPT FROM r)
