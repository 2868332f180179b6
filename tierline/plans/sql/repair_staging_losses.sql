WITH c AS (
  SELECT batch_id, entity_event_id, entity_id, CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END AS fname, CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END AS lname, CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END AS gender
  FROM entity_extract e WHERE entity_type = 'customer' AND batch_id <= (SELECT coalesce(max(batch_id), 0) FROM stg_customers) AND NOT EXISTS (SELECT 1 FROM stg_customers s WHERE s.entity_event_id = e.entity_event_id)),
p AS (
  SELECT batch_id, entity_event_id, entity_id, CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END AS product_name, CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS price_text
  FROM entity_extract e WHERE entity_type = 'product' AND batch_id <= (SELECT coalesce(max(batch_id), 0) FROM stg_products) AND NOT EXISTS (SELECT 1 FROM stg_products s WHERE s.entity_event_id = e.entity_event_id))
SELECT 'stg_customers' AS target_object, batch_id, entity_event_id, entity_id FROM c WHERE coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1
UNION ALL
SELECT 'stg_products', batch_id, entity_event_id, entity_id FROM p WHERE coalesce(length(product_name), 0) <= 50 AND (price_text IS NULL OR (regexp_full_match(price_text, '-?[0-9]+') AND TRY_CAST(price_text AS INTEGER) IS NOT NULL))
