WITH t AS (
  SELECT *, CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END AS fname,
    CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END AS lname,
    CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END AS gender,
    CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END AS product_name,
    CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS price
  FROM entity_extract),
r AS (
  SELECT 'stg_customers' AS target_object, entity_event_id, ROW(batch_id, entity_id, fname, lname, gender)::VARCHAR AS v, 1 AS e, 0 AS s FROM t
  WHERE entity_type = 'customer' AND coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1
  UNION ALL
  SELECT 'stg_products', entity_event_id, ROW(batch_id, entity_id, product_name, TRY_CAST(price AS INTEGER))::VARCHAR, 1, 0 FROM t
  WHERE entity_type = 'product' AND coalesce(length(product_name), 0) <= 50
    AND (price IS NULL OR regexp_full_match(price, '-?[0-9]+') AND TRY_CAST(price AS INTEGER) IS NOT NULL)
  UNION ALL SELECT 'stg_customers', entity_event_id, ROW(batch_id, customer_id, fname, lname, gender)::VARCHAR, 0, 1 FROM stg_customers
  UNION ALL SELECT 'stg_products', entity_event_id, ROW(batch_id, product_id, product_name, unit_price)::VARCHAR, 0, 1 FROM stg_products),
k AS (SELECT target_object, entity_event_id, v, sum(e) AS e, sum(s) AS s FROM r GROUP BY ALL)
SELECT target_object, CAST(floor(entity_event_id / 100) * 100 AS BIGINT) AS range_start, CAST(sum(e) AS BIGINT) AS expected_rows, CAST(sum(s) AS BIGINT) AS staged_rows
FROM k GROUP BY 1, 2 HAVING bool_or(e <> s)
