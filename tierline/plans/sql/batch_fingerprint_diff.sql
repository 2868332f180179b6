WITH src AS (
    SELECT CASE entity_type WHEN 'customer' THEN 'stg_customers' ELSE 'stg_products' END AS target_object,
           batch_id, entity_event_id, COUNT(*) AS n
    FROM entity_extract
    WHERE entity_type IN ('customer', 'product') AND entity_event_id IS NOT NULL
    GROUP BY ALL
), tgt AS (
    SELECT target_object, batch_id, entity_event_id, COUNT(*) AS n
    FROM (
        SELECT 'stg_customers' AS target_object, batch_id, entity_event_id FROM stg_customers
        UNION ALL
        SELECT 'stg_products' AS target_object, batch_id, entity_event_id FROM stg_products
    )
    WHERE entity_event_id IS NOT NULL
    GROUP BY ALL
), per_id AS (
    SELECT COALESCE(s.target_object, t.target_object) AS target_object,
           COALESCE(s.batch_id, t.batch_id) AS batch_id,
           COALESCE(s.n, 0) AS sn, COALESCE(t.n, 0) AS tn
    FROM src s
    FULL JOIN tgt t
      ON s.target_object = t.target_object
     AND s.batch_id IS NOT DISTINCT FROM t.batch_id
     AND s.entity_event_id = t.entity_event_id
)
SELECT target_object, batch_id,
       CAST(SUM(GREATEST(sn - tn, 0)) AS BIGINT) AS missing_in_target,
       CAST(SUM(GREATEST(tn - sn, 0)) AS BIGINT) AS extra_in_target
FROM per_id
GROUP BY target_object, batch_id
HAVING SUM(GREATEST(sn - tn, 0)) > 0 OR SUM(GREATEST(tn - sn, 0)) > 0
