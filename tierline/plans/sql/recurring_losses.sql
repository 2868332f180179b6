WITH g AS (
  SELECT target_object, source_value, count(DISTINCT audit_job_id) AS jobs,
         min(audit_job_id) AS first_job, max(audit_job_id) AS last_job
  FROM recon_detail WHERE audit_result = 'Missing in target table'
  GROUP BY target_object, source_value HAVING count(DISTINCT audit_job_id) >= 2),
present AS (
  SELECT 'stg_customers' AS target_object, CAST(entity_event_id AS VARCHAR) AS source_value FROM stg_customers
  UNION SELECT 'stg_products', CAST(entity_event_id AS VARCHAR) FROM stg_products)
SELECT g.*, NOT EXISTS (SELECT 1 FROM present p WHERE p.target_object = g.target_object AND p.source_value = g.source_value) AS still_missing
FROM g
