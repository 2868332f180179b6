SELECT 'entity_extract' AS table_name, 'batch_id' AS column_name, coalesce(max(batch_id), 0) AS mark FROM entity_extract
UNION ALL SELECT 'entity_extract', 'entity_event_id', coalesce(max(entity_event_id), 0) FROM entity_extract
UNION ALL SELECT 'stg_customers', 'batch_id', coalesce(max(batch_id), 0) FROM stg_customers
UNION ALL SELECT 'stg_products', 'batch_id', coalesce(max(batch_id), 0) FROM stg_products
UNION ALL SELECT 'recon_overview', 'audit_id', coalesce(max(audit_id), 0) FROM recon_overview
UNION ALL SELECT 'recon_overview', 'audit_job_id', coalesce(max(audit_job_id), 0) FROM recon_overview
UNION ALL SELECT 'recon_detail', 'audit_id', coalesce(max(audit_id), 0) FROM recon_detail
UNION ALL SELECT 'recon_detail', 'audit_job_id', coalesce(max(audit_job_id), 0) FROM recon_detail
