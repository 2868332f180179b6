SELECT min(reference_id) AS reference_id, load_phase, source_schema, source_object, source_column,
       filter_query, target_schema, target_object, target_column
FROM recon_rules
WHERE source_column = 'entity_event_id'
GROUP BY load_phase, source_schema, source_object, source_column, filter_query,
         target_schema, target_object, target_column
