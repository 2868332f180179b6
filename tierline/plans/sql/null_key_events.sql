SELECT batch_id,
       count(*) FILTER (WHERE entity_id IS NULL) AS null_entity_id,
       count(*) FILTER (WHERE entity_type IS NULL) AS null_entity_type,
       count(*) FILTER (WHERE entity_json_data IS NULL) AS null_body
FROM entity_extract
GROUP BY batch_id
HAVING count(*) FILTER (WHERE entity_id IS NULL OR entity_type IS NULL OR entity_json_data IS NULL) > 0
