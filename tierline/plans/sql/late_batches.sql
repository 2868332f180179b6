WITH late AS (
  SELECT b.* FROM batch_extract b
  WHERE b.batch_id > 0 AND b.batch_id <= (SELECT max(batch_id) FROM entity_extract)
    AND NOT EXISTS (SELECT 1 FROM entity_extract e WHERE e.batch_id = b.batch_id)),
g AS (SELECT *, CASE WHEN json_valid(json_data) THEN json_data END AS j FROM late)
SELECT batch_id, extraction_date,
       coalesce(json_type(j) = 'OBJECT'
         AND (json_type(j, '$.batch_data') IS NULL OR json_type(j, '$.batch_data') = 'NULL'
              OR (json_type(j, '$.batch_data') = 'ARRAY' AND
                  (SELECT coalesce(bool_and(json_type(j, '$.batch_data[' || i || ']') = 'OBJECT'), true)
                   FROM range(CAST(json_array_length(j, '$.batch_data') AS BIGINT)) t(i)))), false) AS valid
FROM g
