WITH valid AS (
  SELECT batch_id, extraction_date, json_data FROM (
    SELECT batch_id, extraction_date, CASE WHEN json_valid(json_data) THEN json_data END AS json_data FROM batch_extract)
  WHERE batch_id > 0 AND json_data IS NOT NULL AND json_type(json_data) = 'OBJECT'
    AND (json_type(json_data, '$.batch_data') IS NULL OR json_type(json_data, '$.batch_data') = 'NULL'
         OR (json_type(json_data, '$.batch_data') = 'ARRAY' AND
             (SELECT coalesce(bool_and(json_type(json_data, '$.batch_data[' || i || ']') = 'OBJECT'), true)
              FROM range(CAST(json_array_length(json_data, '$.batch_data') AS BIGINT)) t(i))))),
el AS (
  SELECT json_extract(json_data, '$.batch_data[' || i || ']') AS e
  FROM valid, range(CAST(coalesce(json_array_length(json_data, '$.batch_data'), 0) AS BIGINT)) t(i)),
typed AS (
  SELECT CASE WHEN json_type(e, '$.entity_type') = 'VARCHAR' THEN json_extract_string(e, '$.entity_type') END AS entity_type,
         CASE WHEN json_type(e, '$.entity_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.entity_id') AS BIGINT)
              WHEN json_type(e, '$.entity_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$.entity_id'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(e, '$.entity_id') AS BIGINT) END AS entity_id
  FROM el)
SELECT entity_type, lower(regexp_replace(entity_type, '^\s+|\s+$', '', 'g')) AS normalized_type,
       count(*) AS elements, count(DISTINCT entity_id) AS distinct_entity_ids
FROM typed GROUP BY entity_type
