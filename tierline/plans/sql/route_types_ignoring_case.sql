SELECT entity_type, rtrim(lower(entity_type), ' ') AS routed_to, count(*) AS events
FROM entity_extract
WHERE rtrim(lower(entity_type), ' ') IN ('customer', 'product')
GROUP BY entity_type
