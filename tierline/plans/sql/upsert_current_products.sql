SELECT product_id, product_name, unit_price, batch_id, entity_event_id AS last_event_id
FROM stg_products WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY entity_event_id DESC, product_name ASC NULLS LAST, unit_price ASC NULLS LAST, batch_id ASC) = 1
