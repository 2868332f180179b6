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
       CASE WHEN json_type(json_data, '$.batch_data') IS NULL THEN 'absent'
            WHEN json_type(json_data, '$.batch_data') = 'NULL' THEN 'null' ELSE 'empty' END AS reason
FROM valid
WHERE json_type(json_data, '$.batch_data') IS NULL OR json_type(json_data, '$.batch_data') = 'NULL'
   OR json_array_length(json_data, '$.batch_data') = 0
