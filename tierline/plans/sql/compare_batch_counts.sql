WITH r AS (SELECT count(DISTINCT batch_id) AS n FROM entity_extract WHERE entity_type = 'customer'),
     s AS (SELECT count(DISTINCT batch_id) AS n FROM stg_customers)
SELECT r.n AS raw_batch_id_count, s.n AS stg_batch_id_count,
       CASE WHEN r.n = s.n THEN 'Match' ELSE 'Mismatch' END AS batch_id_audit_result,
       r.n - s.n AS batch_id_audit_difference
FROM r, s
