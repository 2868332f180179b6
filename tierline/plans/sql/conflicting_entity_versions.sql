SELECT customer_id, count(DISTINCT (fname, lname, gender)) AS versions, count(*) AS events,
       max(entity_event_id) AS last_event_id
FROM stg_customers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT (fname, lname, gender)) >= 2
