WITH c AS (
  SELECT batch_id, entity_event_id, entity_id, CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END AS fname, CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END AS lname, CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END AS gender
  FROM entity_extract e WHERE entity_type = 'customer' AND batch_id > 0 OR batch_id <= 0),
p AS (
  SELECT batch_id, entity_event_id, entity_id, CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END AS product_name, CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS price_text
  FROM entity_extract e WHERE entity_type = 'product' AND batch_id > 0 OR batch_id <= 0)
SELECT 'stg_customers' AS target_object, count(*) FILTER (WHERE coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1) AS staged_rows,
       count(*) FILTER (WHERE NOT (coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1)) AS quarantined_rows,
       count(DISTINCT batch_id) FILTER (WHERE coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1) AS staged_batches FROM c
UNION ALL
SELECT 'stg_products', count(*) FILTER (WHERE coalesce(length(product_name), 0) <= 50 AND (price_text IS NULL OR (regexp_full_match(price_text, '-?[0-9]+') AND TRY_CAST(price_text AS INTEGER) IS NOT NULL))), count(*) FILTER (WHERE NOT (coalesce(length(product_name), 0) <= 50 AND (price_text IS NULL OR (regexp_full_match(price_text, '-?[0-9]+') AND TRY_CAST(price_text AS INTEGER) IS NOT NULL)))),
       count(DISTINCT batch_id) FILTER (WHERE coalesce(length(product_name), 0) <= 50 AND (price_text IS NULL OR (regexp_full_match(price_text, '-?[0-9]+') AND TRY_CAST(price_text AS INTEGER) IS NOT NULL))) FROM p
