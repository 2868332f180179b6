SELECT entity_event_id AS old_event_id,
       CAST(ROW_NUMBER() OVER (
           ORDER BY batch_id NULLS FIRST, extraction_date NULLS FIRST, entity_id NULLS FIRST,
                    entity_event_id NULLS FIRST, entity_type NULLS FIRST, entity_json_data NULLS FIRST
       ) AS BIGINT) AS new_event_id
FROM entity_extract
