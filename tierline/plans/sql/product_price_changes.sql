WITH d AS (
  SELECT product_id, entity_event_id, batch_id, unit_price FROM stg_products WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, entity_event_id ORDER BY unit_price ASC NULLS LAST, batch_id ASC) = 1),
l AS (SELECT *, lag(unit_price) OVER w AS old_price, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY product_id ORDER BY entity_event_id))
SELECT product_id, entity_event_id, batch_id, old_price, unit_price AS new_price
FROM l WHERE rn > 1 AND old_price IS DISTINCT FROM unit_price
