WITH contacts AS (
  SELECT DISTINCT entity_event_id,
         CASE WHEN json_type(entity_json_data, '$.email') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.email') END AS email,
         CASE WHEN json_type(entity_json_data, '$.phone') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.phone') END AS phone,
         CASE WHEN json_type(entity_json_data, '$.loyalty.tier') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.loyalty.tier') END AS loyalty_tier
  FROM entity_extract)
SELECT s.*, email, phone, loyalty_tier
FROM stg_customers s LEFT JOIN contacts USING (entity_event_id)
