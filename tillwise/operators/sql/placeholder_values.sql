SELECT 'row_id' AS column_name, row_id AS value, count(*) AS occurrences FROM raw_order_lines WHERE row_id <> '' AND lower(trim(row_id, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY row_id
UNION ALL SELECT 'order_id' AS column_name, order_id AS value, count(*) AS occurrences FROM raw_order_lines WHERE order_id <> '' AND lower(trim(order_id, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY order_id
UNION ALL SELECT 'order_date' AS column_name, order_date AS value, count(*) AS occurrences FROM raw_order_lines WHERE order_date <> '' AND lower(trim(order_date, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY order_date
UNION ALL SELECT 'ship_date' AS column_name, ship_date AS value, count(*) AS occurrences FROM raw_order_lines WHERE ship_date <> '' AND lower(trim(ship_date, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY ship_date
UNION ALL SELECT 'ship_mode' AS column_name, ship_mode AS value, count(*) AS occurrences FROM raw_order_lines WHERE ship_mode <> '' AND lower(trim(ship_mode, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY ship_mode
UNION ALL SELECT 'customer_id' AS column_name, customer_id AS value, count(*) AS occurrences FROM raw_order_lines WHERE customer_id <> '' AND lower(trim(customer_id, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY customer_id
UNION ALL SELECT 'customer_name' AS column_name, customer_name AS value, count(*) AS occurrences FROM raw_order_lines WHERE customer_name <> '' AND lower(trim(customer_name, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY customer_name
UNION ALL SELECT 'segment' AS column_name, segment AS value, count(*) AS occurrences FROM raw_order_lines WHERE segment <> '' AND lower(trim(segment, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY segment
UNION ALL SELECT 'country_region' AS column_name, country_region AS value, count(*) AS occurrences FROM raw_order_lines WHERE country_region <> '' AND lower(trim(country_region, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY country_region
UNION ALL SELECT 'city' AS column_name, city AS value, count(*) AS occurrences FROM raw_order_lines WHERE city <> '' AND lower(trim(city, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY city
UNION ALL SELECT 'state' AS column_name, state AS value, count(*) AS occurrences FROM raw_order_lines WHERE state <> '' AND lower(trim(state, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY state
UNION ALL SELECT 'postal_code' AS column_name, postal_code AS value, count(*) AS occurrences FROM raw_order_lines WHERE postal_code <> '' AND lower(trim(postal_code, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY postal_code
UNION ALL SELECT 'region' AS column_name, region AS value, count(*) AS occurrences FROM raw_order_lines WHERE region <> '' AND lower(trim(region, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY region
UNION ALL SELECT 'product_id' AS column_name, product_id AS value, count(*) AS occurrences FROM raw_order_lines WHERE product_id <> '' AND lower(trim(product_id, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY product_id
UNION ALL SELECT 'category' AS column_name, category AS value, count(*) AS occurrences FROM raw_order_lines WHERE category <> '' AND lower(trim(category, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY category
UNION ALL SELECT 'sub_category' AS column_name, sub_category AS value, count(*) AS occurrences FROM raw_order_lines WHERE sub_category <> '' AND lower(trim(sub_category, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY sub_category
UNION ALL SELECT 'product_name' AS column_name, product_name AS value, count(*) AS occurrences FROM raw_order_lines WHERE product_name <> '' AND lower(trim(product_name, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY product_name
UNION ALL SELECT 'sales' AS column_name, sales AS value, count(*) AS occurrences FROM raw_order_lines WHERE sales <> '' AND lower(trim(sales, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY sales
UNION ALL SELECT 'quantity' AS column_name, quantity AS value, count(*) AS occurrences FROM raw_order_lines WHERE quantity <> '' AND lower(trim(quantity, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY quantity
UNION ALL SELECT 'discount' AS column_name, discount AS value, count(*) AS occurrences FROM raw_order_lines WHERE discount <> '' AND lower(trim(discount, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY discount
UNION ALL SELECT 'profit' AS column_name, profit AS value, count(*) AS occurrences FROM raw_order_lines WHERE profit <> '' AND lower(trim(profit, ' ')) IN ('n/a', 'na', 'null', 'none', 'unknown', '-') GROUP BY profit
