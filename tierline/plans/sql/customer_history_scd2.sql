WITH d AS (
  SELECT customer_id, entity_event_id, fname, lname, gender FROM stg_customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, entity_event_id
      ORDER BY fname ASC NULLS LAST, lname ASC NULLS LAST, gender ASC NULLS LAST) = 1),
f AS (SELECT *, CASE WHEN lag(entity_event_id) OVER w IS NULL
                       OR (lag(fname) OVER w, lag(lname) OVER w, lag(gender) OVER w) IS DISTINCT FROM (fname, lname, gender)
                  THEN 1 ELSE 0 END AS start
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY entity_event_id)),
g AS (SELECT *, sum(start) OVER (PARTITION BY customer_id ORDER BY entity_event_id) AS run FROM f),
v AS (SELECT customer_id, run, any_value(fname) AS fname, any_value(lname) AS lname, any_value(gender) AS gender,
             min(entity_event_id) AS from_event_id, max(entity_event_id) AS to_event_id FROM g GROUP BY customer_id, run)
SELECT customer_id, fname, lname, gender, from_event_id, to_event_id,
       lead(from_event_id) OVER (PARTITION BY customer_id ORDER BY from_event_id) AS next_event_id,
       lead(from_event_id) OVER (PARTITION BY customer_id ORDER BY from_event_id) IS NULL AS is_current
FROM v
