SELECT e.batch_id, e.entity_event_id, e.entity_type,
       (SELECT count(*) FROM stg_customers c WHERE c.entity_event_id = e.entity_event_id AND c.customer_id = 777) AS customer_copies,
       (SELECT count(*) FROM stg_products p WHERE p.entity_event_id = e.entity_event_id AND p.product_id = 777) AS product_copies
FROM entity_extract e WHERE e.entity_id = 777
