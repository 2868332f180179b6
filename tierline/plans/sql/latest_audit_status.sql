SELECT load_phase, source_object, source_column, target_object, target_column, audit_job_id,
       batch_id_audit_result, records_audit_result, records_audit_difference, created_date
FROM recon_overview
QUALIFY row_number() OVER (PARTITION BY load_phase, source_object, source_column, target_object, target_column
                           ORDER BY audit_job_id DESC, audit_id DESC) = 1
