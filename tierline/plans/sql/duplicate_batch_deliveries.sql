SELECT batch_id, count(*) AS deliveries, count(DISTINCT json_data) + max(CASE WHEN json_data IS NULL THEN 1 ELSE 0 END) AS distinct_payloads,
       min(extraction_date) AS first_extraction, max(extraction_date) AS last_extraction,
       count(DISTINCT (extraction_date, json_data)) = 1 AS exact_repeat
FROM batch_extract WHERE batch_id IS NOT NULL
GROUP BY batch_id HAVING count(*) >= 2
