WITH d AS (SELECT CASE WHEN json_valid(json_data) AND json_type(json_data) = 'OBJECT' AND json_type(json_data, '$.source_system') = 'VARCHAR' THEN json_extract_string(json_data, '$.source_system') END AS source_system, extraction_date AS t FROM batch_extract),
g AS (SELECT *, t - lag(t) OVER w > INTERVAL 24 HOUR AS starts FROM d WHERE source_system IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY source_system ORDER BY t)),
b AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY source_system ORDER BY t) AS burst FROM g)
SELECT source_system, min(t) AS first_time, max(t) AS last_time, count(*) AS deliveries FROM b GROUP BY source_system, burst
