WITH m AS (
  SELECT entity_type, entity_json_data AS j, unnest(json_keys(entity_json_data)) AS member
  FROM entity_extract WHERE entity_json_data IS NOT NULL),
k AS (
  SELECT entity_type, member, json_type(j, '$."' || member || '"') AS t,
         CAST(json_extract(j, '$."' || member || '"') AS VARCHAR) AS v
  FROM m)
SELECT entity_type, member,
       CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              ELSE CASE WHEN regexp_full_match(v, '-?[0-9]+') THEN 'integer' ELSE 'decimal' END END AS kind,
       count(*) AS events
FROM k GROUP BY 1, 2, 3
