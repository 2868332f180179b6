WITH flat AS (
SELECT * FROM (WITH valid AS (
  SELECT batch_id, extraction_date, json_data FROM (
    SELECT batch_id, extraction_date, CASE WHEN json_valid(json_data) THEN json_data END AS json_data,
           length(json_data) AS payload_chars FROM batch_extract WHERE batch_id > 0)
  WHERE json_data IS NOT NULL AND json_type(json_data) = 'OBJECT'
    AND (json_type(json_data, '$.batch_data') IS NULL OR json_type(json_data, '$.batch_data') = 'NULL'
         OR (json_type(json_data, '$.batch_data') = 'ARRAY' AND
             (SELECT coalesce(bool_and(json_type(json_data, '$.batch_data[' || i || ']') = 'OBJECT'), true)
              FROM range(CAST(json_array_length(json_data, '$.batch_data') AS BIGINT)) t(i))))),
el AS (
  SELECT batch_id, extraction_date, CAST(i AS INTEGER) AS position,
         json_extract(json_data, '$.batch_data[' || i || ']') AS e
  FROM valid, range(CAST(coalesce(json_array_length(json_data, '$.batch_data'), 0) AS BIGINT)) t(i))
SELECT batch_id, extraction_date, position,
       CASE WHEN json_type(e, '$.entity_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.entity_id') AS BIGINT)
            WHEN json_type(e, '$.entity_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.entity_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.entity_id') AS BIGINT) END AS entity_id,
       CASE WHEN json_type(e, '$.entity_type') = 'VARCHAR' THEN json_extract_string(e, '$.entity_type') END AS entity_type,
       CASE WHEN json_type(e, '$.entity') = 'OBJECT' THEN CAST(json_extract(e, '$.entity') AS VARCHAR) END AS entity_json_data
FROM el
)
),
texts AS (
  SELECT batch_id, entity_type,
         CASE WHEN json_type(entity_json_data, '$.first_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.first_name') END AS fname,
         CASE WHEN json_type(entity_json_data, '$.last_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.last_name') END AS lname,
         CASE WHEN json_type(entity_json_data, '$.gender') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.gender') END AS gender,
         CASE WHEN json_type(entity_json_data, '$.product_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.product_name') END AS product_name,
         CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS price_text
  FROM flat WHERE entity_type IN ('customer', 'product')),
judged AS (
  SELECT CASE entity_type WHEN 'customer' THEN 'stg_customers' ELSE 'stg_products' END AS target_object, batch_id,
         CASE WHEN entity_type = 'customer'
              THEN coalesce(length(fname), 0) <= 50 AND coalesce(length(lname), 0) <= 50 AND coalesce(length(gender), 0) <= 1
              ELSE coalesce(length(product_name), 0) <= 50
                   AND (price_text IS NULL OR (regexp_full_match(price_text, '-?[0-9]+') AND TRY_CAST(price_text AS INTEGER) IS NOT NULL))
         END AS ok
  FROM texts),
targets AS (SELECT * FROM (VALUES ('stg_customers'), ('stg_products')) v(target_object)),
c AS (
  SELECT t.target_object,
         count(DISTINCT j.batch_id) AS raw_batch_id_count,
         count(DISTINCT CASE WHEN j.ok THEN j.batch_id END) AS stg_batch_id_count,
         count(j.batch_id) AS raw_records_count,
         count(CASE WHEN j.ok THEN 1 END) AS stg_records_count
  FROM targets t LEFT JOIN judged j ON j.target_object = t.target_object
  GROUP BY t.target_object)
SELECT target_object, raw_batch_id_count, stg_batch_id_count,
       CASE WHEN raw_batch_id_count = stg_batch_id_count THEN 'Match' ELSE 'Mismatch' END AS batch_id_audit_result,
       raw_batch_id_count - stg_batch_id_count AS batch_id_audit_difference,
       raw_records_count, stg_records_count,
       CASE WHEN raw_records_count = stg_records_count THEN 'Match' ELSE 'Mismatch' END AS records_audit_result,
       raw_records_count - stg_records_count AS records_audit_difference
FROM c
