WITH d AS (SELECT batch_id, extraction_date, min(source_system) AS source_system FROM (SELECT CASE WHEN json_valid(json_data) AND json_type(json_data) = 'OBJECT' AND json_type(json_data, '$.source_system') = 'VARCHAR' THEN json_extract_string(json_data, '$.source_system') END AS source_system, * FROM batch_extract) GROUP BY 1, 2),
e AS (SELECT DISTINCT ON (entity_event_id) * FROM entity_extract WHERE entity_type IN ('customer', 'product')),
x AS (SELECT CAST(date_trunc('month', e.extraction_date) AS DATE) AS month, source_system, entity_type AS kind, entity_id,
    CASE entity_type WHEN 'customer' THEN entity_event_id NOT IN (SELECT entity_event_id FROM stg_customers)
      ELSE entity_event_id NOT IN (SELECT entity_event_id FROM stg_products) END AS lost
  FROM e LEFT JOIN d ON d.batch_id = e.batch_id AND d.extraction_date = e.extraction_date)
SELECT month, source_system, kind, grouping(month) = 1 AS all_months, grouping(source_system) = 1 AS all_sources, grouping(kind) = 1 AS all_kinds,
  count(*) AS events, count(*) FILTER (WHERE lost) AS lost_events, count(DISTINCT CASE WHEN lost AND entity_id IS NOT NULL THEN kind || entity_id END) AS lost_entities
FROM x GROUP BY CUBE (month, source_system, kind)
