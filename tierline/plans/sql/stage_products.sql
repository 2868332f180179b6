WITH t AS (
  SELECT batch_id, entity_event_id, entity_id AS product_id,
         CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END AS product_name,
         CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS price_text
  FROM entity_extract
  WHERE entity_type = 'product' AND batch_id > (SELECT coalesce(max(batch_id), 0) FROM stg_products))
SELECT batch_id, entity_event_id, product_id, product_name,
       CASE WHEN regexp_full_match(price_text, '-?[0-9]+') THEN TRY_CAST(price_text AS INTEGER) END AS unit_price
FROM t
WHERE coalesce(length(product_name), 0) <= 50
  AND (price_text IS NULL OR (regexp_full_match(price_text, '-?[0-9]+') AND TRY_CAST(price_text AS INTEGER) IS NOT NULL))
