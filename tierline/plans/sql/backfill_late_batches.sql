WITH deliveries AS (
  SELECT * FROM batch_extract b
  WHERE b.batch_id > 0 AND b.batch_id <= (SELECT max(batch_id) FROM entity_extract)
    AND NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.batch_id = b.batch_id)
),
flat AS (
SELECT * FROM (WITH valid AS (
  SELECT batch_id, extraction_date, json_data FROM (
    SELECT batch_id, extraction_date, CASE WHEN json_valid(json_data) THEN json_data END AS json_data,
           length(json_data) AS payload_chars FROM deliveries)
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
)
SELECT batch_id,
       (SELECT coalesce(max(entity_event_id), 0) FROM entity_extract) + row_number() OVER (ORDER BY batch_id NULLS FIRST, extraction_date NULLS FIRST, entity_id NULLS FIRST,
                                          position, entity_type NULLS FIRST, entity_json_data NULLS FIRST) AS entity_event_id,
       entity_id, extraction_date, entity_type, entity_json_data
FROM flat
