SELECT customer_id, fname, lname, gender, batch_id, entity_event_id AS last_event_id
FROM stg_customers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY entity_event_id DESC, fname ASC NULLS LAST, lname ASC NULLS LAST, gender ASC NULLS LAST, batch_id ASC) = 1
