, c AS (SELECT customer_id, min(customer_name) AS customer_name, min(segment) AS segment FROM clean GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, customer_name, segment,
  array_to_string(list_transform(string_split(customer_name, ' '), lambda w: left(w, 1) || '.'), ' ') || ' (' || customer_id || ')' AS customer_name_masked
FROM c
