WITH e AS (SELECT entity_type, entity_id, entity_event_id, extraction_date FROM entity_extract
  WHERE entity_type IN ('customer', 'product') AND entity_id IS NOT NULL AND extraction_date IS NOT NULL)
SELECT *, (SELECT count(*) FROM e AS o WHERE o.entity_type = e.entity_type AND o.entity_id = e.entity_id
  AND o.extraction_date < e.extraction_date AND o.extraction_date >= e.extraction_date - INTERVAL 168 HOUR) AS events_before
FROM e
