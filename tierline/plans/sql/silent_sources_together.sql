WITH d AS (SELECT CASE WHEN json_valid(json_data) AND json_type(json_data) = 'OBJECT' AND json_type(json_data, '$.source_system') = 'VARCHAR' THEN json_extract_string(json_data, '$.source_system') END AS source_system, extraction_date AS t FROM batch_extract WHERE t IS NOT NULL),
s AS (SELECT source_system, t AS a, coalesce(lead(t) OVER (PARTITION BY source_system ORDER BY t), (SELECT max(t) FROM d WHERE source_system IS NOT NULL)) AS b
  FROM (SELECT DISTINCT * FROM d WHERE source_system IS NOT NULL) QUALIFY b - a > INTERVAL 24 HOUR),
c AS (SELECT t, lead(t) OVER (ORDER BY t) AS u FROM (SELECT a AS t FROM s UNION SELECT b FROM s))
SELECT c.t AS silent_from, c.u AS silent_to, source_system, count(*) OVER (PARTITION BY c.t) AS silent_sources
FROM c JOIN s ON a <= c.t AND c.u <= b QUALIFY silent_sources > 1
