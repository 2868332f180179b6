SELECT e.batch_id, e.entity_event_id, e.entity_id
FROM entity_extract e
WHERE e.entity_type = 'product'
  AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.entity_event_id = e.entity_event_id)
