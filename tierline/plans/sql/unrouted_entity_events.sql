SELECT entity_type, count(*) AS events, count(DISTINCT batch_id) AS batches
FROM entity_extract
WHERE entity_type IS NULL OR entity_type NOT IN ('customer', 'product')
GROUP BY entity_type
