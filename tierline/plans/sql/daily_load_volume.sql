SELECT CAST(extraction_date AS DATE) AS day,
       CASE WHEN entity_type = 'customer' THEN 'customer' WHEN entity_type = 'product' THEN 'product' ELSE 'other' END AS kind,
       count(*) AS events, count(DISTINCT entity_id) AS entities, count(DISTINCT batch_id) AS batches
FROM entity_extract
GROUP BY 1, 2
