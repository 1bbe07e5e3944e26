SELECT 'raw_order_lines' AS table_name, 'sales' AS column_name, sales AS value, count(*) AS occurrences FROM raw_order_lines WHERE sales IS NOT NULL AND trim(sales, ' ') <> '' AND NOT regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') GROUP BY sales
UNION ALL SELECT 'raw_order_lines' AS table_name, 'discount' AS column_name, discount AS value, count(*) AS occurrences FROM raw_order_lines WHERE discount IS NOT NULL AND trim(discount, ' ') <> '' AND NOT regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') GROUP BY discount
UNION ALL SELECT 'raw_order_lines' AS table_name, 'profit' AS column_name, profit AS value, count(*) AS occurrences FROM raw_order_lines WHERE profit IS NOT NULL AND trim(profit, ' ') <> '' AND NOT regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') GROUP BY profit
UNION ALL SELECT 'raw_order_lines' AS table_name, 'quantity' AS column_name, quantity AS value, count(*) AS occurrences FROM raw_order_lines WHERE quantity IS NOT NULL AND trim(quantity, ' ') <> '' AND NOT regexp_full_match(quantity, '-?[0-9]+') GROUP BY quantity
UNION ALL SELECT 'raw_order_lines' AS table_name, 'order_date' AS column_name, order_date AS value, count(*) AS occurrences FROM raw_order_lines WHERE order_date IS NOT NULL AND trim(order_date, ' ') <> '' AND NOT regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') GROUP BY order_date
UNION ALL SELECT 'raw_order_lines' AS table_name, 'ship_date' AS column_name, ship_date AS value, count(*) AS occurrences FROM raw_order_lines WHERE ship_date IS NOT NULL AND trim(ship_date, ' ') <> '' AND NOT regexp_full_match(ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') GROUP BY ship_date
UNION ALL SELECT 'raw_order_lines' AS table_name, 'postal_code' AS column_name, postal_code AS value, count(*) AS occurrences FROM raw_order_lines WHERE postal_code IS NOT NULL AND trim(postal_code, ' ') <> '' AND NOT regexp_full_match(postal_code, '[0-9]{5}') GROUP BY postal_code
UNION ALL SELECT 'raw_targets' AS table_name, 'revenue_target' AS column_name, revenue_target AS value, count(*) AS occurrences FROM raw_targets WHERE revenue_target IS NOT NULL AND trim(revenue_target, ' ') <> '' AND NOT regexp_full_match(revenue_target, '-?[0-9]+(\.[0-9]+)?') GROUP BY revenue_target
UNION ALL SELECT 'raw_targets' AS table_name, 'year' AS column_name, year AS value, count(*) AS occurrences FROM raw_targets WHERE year IS NOT NULL AND trim(year, ' ') <> '' AND NOT regexp_full_match(year, '[0-9]{4}') GROUP BY year
