WITH t AS (
  SELECT entity_type, entity_id, batch_id,
         CASE WHEN entity_type = 'customer' THEN [CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END, CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END, CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END]
              ELSE [CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END, CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END] END AS version
  FROM entity_extract WHERE entity_type IN ('customer', 'product') AND entity_id IS NOT NULL)
SELECT entity_type, entity_id, count(DISTINCT batch_id) AS batches, count(*) AS events, count(DISTINCT version) AS versions
FROM t GROUP BY entity_type, entity_id HAVING count(DISTINCT batch_id) >= 2
