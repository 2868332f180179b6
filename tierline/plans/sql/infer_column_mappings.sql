WITH b AS (SELECT DISTINCT ON (entity_event_id) entity_event_id, entity_json_data AS j FROM entity_extract),
v AS (SELECT 'stg_customers' AS target_object, entity_event_id, unnest(['fname', 'lname', 'gender']) AS target_column, unnest([fname, lname, gender]) AS v FROM stg_customers
  UNION ALL SELECT 'stg_products', entity_event_id, unnest(['product_name', 'unit_price']), unnest([product_name, CAST(unit_price AS VARCHAR)]) FROM stg_products),
r AS (SELECT row_number() OVER () AS n, * FROM v JOIN b USING (entity_event_id)),
k AS (SELECT n, target_object, target_column, v, j, unnest(json_keys(j)) AS member FROM r WHERE v IS NOT NULL),
m AS (SELECT target_object, target_column, member, count(*) AS matches FROM k
  WHERE json_type(j, '$."' || member || '"') NOT IN ('OBJECT', 'ARRAY', 'NULL') AND json_extract_string(j, '$."' || member || '"') = v GROUP BY ALL),
w AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY target_object, target_column ORDER BY matches DESC, member) = 1),
c AS (SELECT target_object, target_column, count(v) AS compared FROM r GROUP BY ALL)
SELECT target_object, target_column, member, coalesce(matches, 0) AS matches, compared FROM c LEFT JOIN w USING (target_object, target_column)
