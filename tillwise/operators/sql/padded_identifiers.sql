SELECT 'row_id' AS column_name, count(*) FILTER (WHERE row_id <> trim(row_id, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id <> trim(order_id, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'order_date' AS column_name, count(*) FILTER (WHERE order_date <> trim(order_date, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'ship_date' AS column_name, count(*) FILTER (WHERE ship_date <> trim(ship_date, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'ship_mode' AS column_name, count(*) FILTER (WHERE ship_mode <> trim(ship_mode, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id <> trim(customer_id, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name <> trim(customer_name, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'segment' AS column_name, count(*) FILTER (WHERE segment <> trim(segment, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'country_region' AS column_name, count(*) FILTER (WHERE country_region <> trim(country_region, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'city' AS column_name, count(*) FILTER (WHERE city <> trim(city, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'state' AS column_name, count(*) FILTER (WHERE state <> trim(state, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'postal_code' AS column_name, count(*) FILTER (WHERE postal_code <> trim(postal_code, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'region' AS column_name, count(*) FILTER (WHERE region <> trim(region, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id <> trim(product_id, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'category' AS column_name, count(*) FILTER (WHERE category <> trim(category, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'sub_category' AS column_name, count(*) FILTER (WHERE sub_category <> trim(sub_category, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'product_name' AS column_name, count(*) FILTER (WHERE product_name <> trim(product_name, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'sales' AS column_name, count(*) FILTER (WHERE sales <> trim(sales, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'quantity' AS column_name, count(*) FILTER (WHERE quantity <> trim(quantity, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'discount' AS column_name, count(*) FILTER (WHERE discount <> trim(discount, ' ')) AS padded_rows FROM raw_order_lines
UNION ALL SELECT 'profit' AS column_name, count(*) FILTER (WHERE profit <> trim(profit, ' ')) AS padded_rows FROM raw_order_lines
