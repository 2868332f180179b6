WITH t AS (
  SELECT entity_event_id, entity_type, m.col AS target_column, m.width,
         CASE WHEN json_type(entity_json_data, m.path) NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, m.path) END AS v
  FROM entity_extract
  JOIN (VALUES ('customer', 'fname', '$.first_name', 50), ('customer', 'lname', '$.last_name', 50),
               ('customer', 'gender', '$.gender', 1), ('product', 'product_name', '$.product_name', 50))
       m(etype, col, path, width) ON entity_extract.entity_type = m.etype)
SELECT entity_event_id, target_column, width, CAST(length(v) AS INTEGER) AS length
FROM t WHERE length(v) > width
