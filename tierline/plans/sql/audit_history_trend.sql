WITH d AS (SELECT DISTINCT * FROM recon_overview),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY target_object, audit_job_id ORDER BY audit_id, created_date NULLS LAST,
  batch_id_audit_difference NULLS LAST, records_audit_difference NULLS LAST, records_audit_result NULLS LAST) = 1)
SELECT target_object, audit_job_id, created_date, batch_id_audit_difference, records_audit_difference,
       records_audit_result,
       max(records_audit_difference) OVER (PARTITION BY target_object ORDER BY audit_job_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS worst_so_far
FROM f
