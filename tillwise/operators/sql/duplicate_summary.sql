
SELECT duplicate_type, count(*) AS keys FROM (
SELECT order_id, product_id, count(*) AS occurrences, count(DISTINCT row(order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, category, sub_category, product_name, sales, quantity, discount, profit)) AS versions,
  CASE WHEN count(DISTINCT row(order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, category, sub_category, product_name, sales, quantity, discount, profit)) = 1 THEN 'EXACT_DUPLICATE' ELSE 'MULTIPLE_VERSIONS' END AS duplicate_type
FROM raw_order_lines GROUP BY order_id, product_id HAVING count(*) > 1
) GROUP BY duplicate_type
