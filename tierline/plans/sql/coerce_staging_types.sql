WITH p AS (
  SELECT entity_event_id,
         CASE WHEN json_type(entity_json_data, '$.unit_price') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(entity_json_data, '$.unit_price') END AS price_text
  FROM entity_extract WHERE entity_type = 'product')
SELECT entity_event_id, price_text,
       CASE WHEN regexp_full_match(price_text, '-?[0-9]+') THEN TRY_CAST(price_text AS INTEGER) END AS unit_price,
       CASE WHEN price_text IS NULL THEN NULL
            WHEN NOT regexp_full_match(price_text, '-?[0-9]+') THEN 'not_integer'
            WHEN TRY_CAST(price_text AS INTEGER) IS NULL THEN 'out_of_range' END AS error
FROM p
