SELECT 'quantity_non_positive' AS rule_name, count(*) FILTER (WHERE regexp_full_match(quantity, '-?[0-9]+') AND TRY_CAST(quantity AS BIGINT) <= 0) AS violations FROM raw_order_lines
UNION ALL SELECT 'discount_out_of_range', count(*) FILTER (WHERE regexp_full_match(discount, '-?[0-9]+(\.[0-9]+)?') AND (TRY_CAST(discount AS DECIMAL(20,4)) < 0 OR TRY_CAST(discount AS DECIMAL(20,4)) > 1)) FROM raw_order_lines
UNION ALL SELECT 'sales_negative', count(*) FILTER (WHERE regexp_full_match(sales, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(sales AS DECIMAL(24,4)) < 0) FROM raw_order_lines
UNION ALL SELECT 'profit_negative', count(*) FILTER (WHERE regexp_full_match(profit, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(profit AS DECIMAL(24,4)) < 0) FROM raw_order_lines
