SELECT entity_type, entity_id, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       min(extraction_date) AS first_extraction, max(extraction_date) AS last_extraction, count(*) AS events
FROM entity_extract
WHERE entity_type IN ('customer', 'product') AND entity_id IS NOT NULL
GROUP BY entity_type, entity_id
