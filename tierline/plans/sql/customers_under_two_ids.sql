WITH c AS (
  SELECT customer_id, trim(regexp_replace(lower(fname || ' ' || lname), ' +', ' ', 'g'), ' ') AS name FROM (
    SELECT * FROM stg_customers WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id
      ORDER BY entity_event_id DESC, fname NULLS LAST, lname NULLS LAST, gender NULLS LAST, batch_id) = 1)),
g AS (SELECT DISTINCT customer_id, substr(name, i, 3) AS g FROM c, LATERAL (SELECT unnest(range(1, greatest(length(name) - 2, 1) + 1)) AS i) WHERE name <> ''),
n AS (SELECT customer_id, count(*) AS n FROM g GROUP BY 1),
s AS (SELECT a.customer_id AS a, b.customer_id AS b, count(*) AS k FROM g a JOIN g b ON a.g = b.g AND a.customer_id < b.customer_id GROUP BY 1, 2)
SELECT a AS customer_id_a, b AS customer_id_b, k / (x.n + y.n - k) AS similarity FROM s JOIN n x ON x.customer_id = a JOIN n y ON y.customer_id = b
WHERE 10 * k >= 6 * (x.n + y.n - k)
