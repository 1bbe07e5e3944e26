SELECT 'raw_order_lines' AS table_name, 'sales' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE sales IS NOT NULL AND trim(sales, ' ') <> '' AND NOT regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_order_lines' AS table_name, 'discount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE discount IS NOT NULL AND trim(discount, ' ') <> '' AND NOT regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_order_lines' AS table_name, 'profit' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE profit IS NOT NULL AND trim(profit, ' ') <> '' AND NOT regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_order_lines' AS table_name, 'quantity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE quantity IS NOT NULL AND trim(quantity, ' ') <> '' AND NOT regexp_full_match(quantity, '-?[0-9]+')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_order_lines' AS table_name, 'order_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE order_date IS NOT NULL AND trim(order_date, ' ') <> '' AND NOT regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_order_lines' AS table_name, 'ship_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ship_date IS NOT NULL AND trim(ship_date, ' ') <> '' AND NOT regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_order_lines' AS table_name, 'postal_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE postal_code IS NOT NULL AND trim(postal_code, ' ') <> '' AND NOT regexp_full_match(postal_code, '[0-9]{5}')) AS invalid_rows FROM raw_order_lines
UNION ALL SELECT 'raw_targets' AS table_name, 'revenue_target' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE revenue_target IS NOT NULL AND trim(revenue_target, ' ') <> '' AND NOT regexp_full_match(revenue_target, '-?[0-9]+(\.[0-9]+)?')) AS invalid_rows FROM raw_targets
UNION ALL SELECT 'raw_targets' AS table_name, 'year' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE year IS NOT NULL AND trim(year, ' ') <> '' AND NOT regexp_full_match(year, '[0-9]{4}')) AS invalid_rows FROM raw_targets
