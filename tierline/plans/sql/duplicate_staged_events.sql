SELECT 'stg_customers' AS target_object, entity_event_id, count(*) AS copies,
       count(DISTINCT (batch_id, entity_event_id, customer_id, fname, lname, gender)) = 1 AS identical
FROM stg_customers GROUP BY entity_event_id HAVING count(*) >= 2
UNION ALL
SELECT 'stg_products', entity_event_id, count(*),
       count(DISTINCT (batch_id, entity_event_id, product_id, product_name, unit_price)) = 1
FROM stg_products GROUP BY entity_event_id HAVING count(*) >= 2
