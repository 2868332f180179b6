WITH f AS (SELECT target_object, audit_job_id, records_audit_difference FROM recon_overview
           QUALIFY row_number() OVER (PARTITION BY target_object, audit_job_id ORDER BY audit_id) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY target_object ORDER BY audit_job_id DESC) AS k FROM f)
SELECT a.target_object, b.audit_job_id AS previous_job, a.audit_job_id AS latest_job,
       b.records_audit_difference AS previous_difference, a.records_audit_difference AS latest_difference,
       a.records_audit_difference - b.records_audit_difference AS change
FROM r a JOIN r b ON a.target_object = b.target_object AND a.k = 1 AND b.k = 2
