WITH valid AS (
  SELECT batch_id, extraction_date, json_data FROM (
    SELECT batch_id, extraction_date, CASE WHEN json_valid(json_data) THEN json_data END AS json_data,
           length(json_data) AS payload_chars FROM batch_extract)
  WHERE json_data IS NOT NULL AND json_type(json_data) = 'OBJECT'
    AND (json_type(json_data, '$.batch_data') IS NULL OR json_type(json_data, '$.batch_data') = 'NULL'
         OR (json_type(json_data, '$.batch_data') = 'ARRAY' AND
             (SELECT coalesce(bool_and(json_type(json_data, '$.batch_data[' || i || ']') = 'OBJECT'), true)
              FROM range(CAST(json_array_length(json_data, '$.batch_data') AS BIGINT)) t(i)))))
SELECT batch_id, extraction_date,
       CAST(coalesce(json_array_length(json_data, '$.batch_data'), 0) AS BIGINT) AS elements,
       (SELECT count(*) FROM range(CAST(coalesce(json_array_length(json_data, '$.batch_data'), 0) AS BIGINT)) t(i)
        WHERE json_type(json_data, '$.batch_data[' || i || '].entity_type') = 'VARCHAR'
          AND json_extract_string(json_data, '$.batch_data[' || i || '].entity_type') = 'customer') AS customers,
       (SELECT count(*) FROM range(CAST(coalesce(json_array_length(json_data, '$.batch_data'), 0) AS BIGINT)) t(i)
        WHERE json_type(json_data, '$.batch_data[' || i || '].entity_type') = 'VARCHAR'
          AND json_extract_string(json_data, '$.batch_data[' || i || '].entity_type') = 'product') AS products,
       (SELECT count(*) FROM range(CAST(coalesce(json_array_length(json_data, '$.batch_data'), 0) AS BIGINT)) t(i)
        WHERE json_type(json_data, '$.batch_data[' || i || '].entity_type') IS DISTINCT FROM 'VARCHAR'
           OR json_extract_string(json_data, '$.batch_data[' || i || '].entity_type') NOT IN ('customer', 'product')) AS other,
       CAST(length(json_data) AS BIGINT) AS payload_chars
FROM valid
