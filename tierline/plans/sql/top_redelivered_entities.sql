WITH c AS (
  SELECT entity_type, entity_id, count(*) AS events FROM entity_extract
  WHERE entity_type IN ('customer', 'product') AND entity_id IS NOT NULL
  GROUP BY entity_type, entity_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, entity_id ASC, entity_type ASC) AS INTEGER) AS rank,
       entity_type, entity_id, events
FROM c QUALIFY rank <= 10
