SELECT 'row_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE row_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(row_id, ' ') = '') AS blank_count, count(DISTINCT row_id) AS distinct_count, min(row_id) AS min_value, max(row_id) AS max_value FROM raw_order_lines
UNION ALL SELECT 'order_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE order_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(order_id, ' ') = '') AS blank_count, count(DISTINCT order_id) AS distinct_count, min(order_id) AS min_value, max(order_id) AS max_value FROM raw_order_lines
UNION ALL SELECT 'order_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE order_date IS NULL) AS null_count, count(*) FILTER (WHERE trim(order_date, ' ') = '') AS blank_count, count(DISTINCT order_date) AS distinct_count, min(order_date) AS min_value, max(order_date) AS max_value FROM raw_order_lines
UNION ALL SELECT 'ship_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ship_date IS NULL) AS null_count, count(*) FILTER (WHERE trim(ship_date, ' ') = '') AS blank_count, count(DISTINCT ship_date) AS distinct_count, min(ship_date) AS min_value, max(ship_date) AS max_value FROM raw_order_lines
UNION ALL SELECT 'ship_mode' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ship_mode IS NULL) AS null_count, count(*) FILTER (WHERE trim(ship_mode, ' ') = '') AS blank_count, count(DISTINCT ship_mode) AS distinct_count, min(ship_mode) AS min_value, max(ship_mode) AS max_value FROM raw_order_lines
UNION ALL SELECT 'customer_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(customer_id, ' ') = '') AS blank_count, count(DISTINCT customer_id) AS distinct_count, min(customer_id) AS min_value, max(customer_id) AS max_value FROM raw_order_lines
UNION ALL SELECT 'customer_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE customer_name IS NULL) AS null_count, count(*) FILTER (WHERE trim(customer_name, ' ') = '') AS blank_count, count(DISTINCT customer_name) AS distinct_count, min(customer_name) AS min_value, max(customer_name) AS max_value FROM raw_order_lines
UNION ALL SELECT 'segment' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE segment IS NULL) AS null_count, count(*) FILTER (WHERE trim(segment, ' ') = '') AS blank_count, count(DISTINCT segment) AS distinct_count, min(segment) AS min_value, max(segment) AS max_value FROM raw_order_lines
UNION ALL SELECT 'country_region' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE country_region IS NULL) AS null_count, count(*) FILTER (WHERE trim(country_region, ' ') = '') AS blank_count, count(DISTINCT country_region) AS distinct_count, min(country_region) AS min_value, max(country_region) AS max_value FROM raw_order_lines
UNION ALL SELECT 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE trim(city, ' ') = '') AS blank_count, count(DISTINCT city) AS distinct_count, min(city) AS min_value, max(city) AS max_value FROM raw_order_lines
UNION ALL SELECT 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE state IS NULL) AS null_count, count(*) FILTER (WHERE trim(state, ' ') = '') AS blank_count, count(DISTINCT state) AS distinct_count, min(state) AS min_value, max(state) AS max_value FROM raw_order_lines
UNION ALL SELECT 'postal_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE postal_code IS NULL) AS null_count, count(*) FILTER (WHERE trim(postal_code, ' ') = '') AS blank_count, count(DISTINCT postal_code) AS distinct_count, min(postal_code) AS min_value, max(postal_code) AS max_value FROM raw_order_lines
UNION ALL SELECT 'region' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE region IS NULL) AS null_count, count(*) FILTER (WHERE trim(region, ' ') = '') AS blank_count, count(DISTINCT region) AS distinct_count, min(region) AS min_value, max(region) AS max_value FROM raw_order_lines
UNION ALL SELECT 'product_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_id IS NULL) AS null_count, count(*) FILTER (WHERE trim(product_id, ' ') = '') AS blank_count, count(DISTINCT product_id) AS distinct_count, min(product_id) AS min_value, max(product_id) AS max_value FROM raw_order_lines
UNION ALL SELECT 'category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE category IS NULL) AS null_count, count(*) FILTER (WHERE trim(category, ' ') = '') AS blank_count, count(DISTINCT category) AS distinct_count, min(category) AS min_value, max(category) AS max_value FROM raw_order_lines
UNION ALL SELECT 'sub_category' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sub_category IS NULL) AS null_count, count(*) FILTER (WHERE trim(sub_category, ' ') = '') AS blank_count, count(DISTINCT sub_category) AS distinct_count, min(sub_category) AS min_value, max(sub_category) AS max_value FROM raw_order_lines
UNION ALL SELECT 'product_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE product_name IS NULL) AS null_count, count(*) FILTER (WHERE trim(product_name, ' ') = '') AS blank_count, count(DISTINCT product_name) AS distinct_count, min(product_name) AS min_value, max(product_name) AS max_value FROM raw_order_lines
UNION ALL SELECT 'sales' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sales IS NULL) AS null_count, count(*) FILTER (WHERE trim(sales, ' ') = '') AS blank_count, count(DISTINCT sales) AS distinct_count, min(sales) AS min_value, max(sales) AS max_value FROM raw_order_lines
UNION ALL SELECT 'quantity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE quantity IS NULL) AS null_count, count(*) FILTER (WHERE trim(quantity, ' ') = '') AS blank_count, count(DISTINCT quantity) AS distinct_count, min(quantity) AS min_value, max(quantity) AS max_value FROM raw_order_lines
UNION ALL SELECT 'discount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE discount IS NULL) AS null_count, count(*) FILTER (WHERE trim(discount, ' ') = '') AS blank_count, count(DISTINCT discount) AS distinct_count, min(discount) AS min_value, max(discount) AS max_value FROM raw_order_lines
UNION ALL SELECT 'profit' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE profit IS NULL) AS null_count, count(*) FILTER (WHERE trim(profit, ' ') = '') AS blank_count, count(DISTINCT profit) AS distinct_count, min(profit) AS min_value, max(profit) AS max_value FROM raw_order_lines
