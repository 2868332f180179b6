WITH e AS (SELECT row_number() OVER () AS n, batch_id, entity_event_id, entity_id AS product_id FROM entity_extract WHERE entity_type = 'product')
SELECT e.batch_id, e.entity_event_id, e.product_id, p.unit_price, p.entity_event_id AS price_event_id
FROM e LEFT JOIN stg_products p ON p.product_id = e.product_id AND p.entity_event_id <= e.entity_event_id AND p.unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.n ORDER BY p.entity_event_id DESC NULLS LAST, p.unit_price) = 1
