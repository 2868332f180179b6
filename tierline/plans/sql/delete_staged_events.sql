SELECT * FROM stg_customers WHERE NOT coalesce(entity_event_id % 97 = 0 OR lname = upper(lname), false)
