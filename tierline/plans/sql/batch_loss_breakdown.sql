WITH src AS (
    SELECT CASE entity_type WHEN 'customer' THEN 'stg_customers' ELSE 'stg_products' END AS target_object,
           batch_id, entity_event_id
    FROM entity_extract
    WHERE entity_type IN ('customer', 'product')
), tgt AS (
    SELECT 'stg_customers' AS target_object, batch_id, entity_event_id FROM stg_customers
    UNION ALL
    SELECT 'stg_products' AS target_object, batch_id, entity_event_id FROM stg_products
), tgt_keys AS (
    SELECT DISTINCT target_object, entity_event_id FROM tgt WHERE entity_event_id IS NOT NULL
), raw_side AS (
    SELECT s.target_object, s.batch_id,
           COUNT(s.entity_event_id) AS raw_records,
           COUNT(*) FILTER (WHERE k.entity_event_id IS NULL) AS missing
    FROM src s
    LEFT JOIN tgt_keys k ON k.target_object = s.target_object AND k.entity_event_id = s.entity_event_id
    GROUP BY s.target_object, s.batch_id
), stg_side AS (
    SELECT target_object, batch_id, COUNT(entity_event_id) AS stg_records
    FROM tgt
    GROUP BY target_object, batch_id
)
SELECT COALESCE(r.target_object, t.target_object) AS target_object,
       COALESCE(r.batch_id, t.batch_id) AS batch_id,
       CAST(COALESCE(r.raw_records, 0) AS BIGINT) AS raw_records,
       CAST(COALESCE(t.stg_records, 0) AS BIGINT) AS stg_records,
       CAST(COALESCE(r.missing, 0) AS BIGINT) AS missing,
       CASE WHEN COALESCE(r.raw_records, 0) = COALESCE(t.stg_records, 0) THEN 'Match' ELSE 'Mismatch' END
           AS records_audit_result
FROM raw_side r
FULL JOIN stg_side t
  ON r.target_object = t.target_object AND r.batch_id IS NOT DISTINCT FROM t.batch_id
