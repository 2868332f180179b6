WITH r AS (SELECT count(entity_event_id) AS n FROM entity_extract WHERE entity_type = 'product'),
     s AS (SELECT count(entity_event_id) AS n FROM stg_products)
SELECT r.n AS raw_records_count, s.n AS stg_records_count,
       CASE WHEN r.n = s.n THEN 'Match' ELSE 'Mismatch' END AS records_audit_result,
       r.n - s.n AS records_audit_difference
FROM r, s
