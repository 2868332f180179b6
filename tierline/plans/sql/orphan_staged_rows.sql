SELECT 'stg_customers' AS target_object, s.batch_id, s.entity_event_id,
       CASE WHEN EXISTS (SELECT 1 FROM entity_extract e WHERE e.entity_event_id = s.entity_event_id)
            THEN 'wrong_type' ELSE 'no_such_event' END AS reason
FROM stg_customers s
WHERE NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.entity_event_id = s.entity_event_id AND e.entity_type = 'customer')
UNION ALL
SELECT 'stg_products', s.batch_id, s.entity_event_id,
       CASE WHEN EXISTS (SELECT 1 FROM entity_extract e WHERE e.entity_event_id = s.entity_event_id)
            THEN 'wrong_type' ELSE 'no_such_event' END
FROM stg_products s
WHERE NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.entity_event_id = s.entity_event_id AND e.entity_type = 'product')
