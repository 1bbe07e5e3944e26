SELECT 'ship_mode' AS column_name, count(DISTINCT ship_mode) AS raw_distinct, count(DISTINCT lower(trim(ship_mode, ' '))) AS normalised_distinct, count(DISTINCT ship_mode) - count(DISTINCT lower(trim(ship_mode, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'customer_name' AS column_name, count(DISTINCT customer_name) AS raw_distinct, count(DISTINCT lower(trim(customer_name, ' '))) AS normalised_distinct, count(DISTINCT customer_name) - count(DISTINCT lower(trim(customer_name, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'segment' AS column_name, count(DISTINCT segment) AS raw_distinct, count(DISTINCT lower(trim(segment, ' '))) AS normalised_distinct, count(DISTINCT segment) - count(DISTINCT lower(trim(segment, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'country_region' AS column_name, count(DISTINCT country_region) AS raw_distinct, count(DISTINCT lower(trim(country_region, ' '))) AS normalised_distinct, count(DISTINCT country_region) - count(DISTINCT lower(trim(country_region, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'city' AS column_name, count(DISTINCT city) AS raw_distinct, count(DISTINCT lower(trim(city, ' '))) AS normalised_distinct, count(DISTINCT city) - count(DISTINCT lower(trim(city, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'state' AS column_name, count(DISTINCT state) AS raw_distinct, count(DISTINCT lower(trim(state, ' '))) AS normalised_distinct, count(DISTINCT state) - count(DISTINCT lower(trim(state, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'region' AS column_name, count(DISTINCT region) AS raw_distinct, count(DISTINCT lower(trim(region, ' '))) AS normalised_distinct, count(DISTINCT region) - count(DISTINCT lower(trim(region, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'category' AS column_name, count(DISTINCT category) AS raw_distinct, count(DISTINCT lower(trim(category, ' '))) AS normalised_distinct, count(DISTINCT category) - count(DISTINCT lower(trim(category, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'sub_category' AS column_name, count(DISTINCT sub_category) AS raw_distinct, count(DISTINCT lower(trim(sub_category, ' '))) AS normalised_distinct, count(DISTINCT sub_category) - count(DISTINCT lower(trim(sub_category, ' '))) AS difference FROM raw_order_lines
UNION ALL SELECT 'product_name' AS column_name, count(DISTINCT product_name) AS raw_distinct, count(DISTINCT lower(trim(product_name, ' '))) AS normalised_distinct, count(DISTINCT product_name) - count(DISTINCT lower(trim(product_name, ' '))) AS difference FROM raw_order_lines
