WITH valid AS (
  SELECT json_data FROM (SELECT CASE WHEN json_valid(json_data) THEN json_data END AS json_data FROM batch_extract)
  WHERE json_data IS NOT NULL AND json_type(json_data) = 'OBJECT' AND json_type(json_data, '$.batch_data') = 'ARRAY'
    AND (SELECT coalesce(bool_and(json_type(json_data, '$.batch_data[' || i || ']') = 'OBJECT'), true)
         FROM range(CAST(json_array_length(json_data, '$.batch_data') AS BIGINT)) t(i))),
elements AS (
  SELECT json_extract(json_data, '$.batch_data[' || i || ']') AS e
  FROM valid, range(CAST(json_array_length(json_data, '$.batch_data') AS BIGINT)) t(i)),
found AS (
  SELECT CASE WHEN json_type(e, '$.entity_id') IN ('BIGINT', 'UBIGINT')
                OR regexp_full_match(json_extract_string(e, '$.entity_id'), '-?[0-9]+')
           THEN TRY_CAST(json_extract_string(e, '$.entity_id') AS BIGINT) END AS id,
         CASE WHEN json_type(e, '$.entity_type') = 'VARCHAR' THEN json_extract_string(e, '$.entity_type') END AS kind, 'landed' AS layer
  FROM elements
  UNION ALL SELECT entity_id, entity_type, 'raw' FROM entity_extract
  UNION ALL SELECT customer_id, 'customer', 'staged' FROM stg_customers)
SELECT id AS customer_id, count(*) FILTER (layer = 'landed') AS landed_elements,
       count(*) FILTER (layer = 'raw') AS raw_events, count(*) FILTER (layer = 'staged') AS staged_rows
FROM found WHERE lower(trim(kind)) = 'customer' AND id % 20 = 0 GROUP BY id
