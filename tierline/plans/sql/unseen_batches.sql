SELECT * FROM batch_extract
WHERE batch_id > (SELECT coalesce(max(batch_id), 0) FROM entity_extract)
