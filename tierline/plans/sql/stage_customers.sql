WITH t AS (
  SELECT batch_id, entity_event_id, entity_id AS customer_id,
         CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END AS fname,
         CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END AS lname,
         CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END AS gender
  FROM entity_extract
  WHERE entity_type = 'customer' AND batch_id > (SELECT coalesce(max(batch_id), 0) FROM stg_customers))
SELECT * FROM t
WHERE coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1
