SELECT entity_event_id, entity_type,
       CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END AS first_name,
       CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END AS last_name,
       CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END AS gender,
       CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END AS product_name,
       CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS unit_price
FROM entity_extract
