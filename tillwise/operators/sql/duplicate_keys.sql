SELECT order_id, product_id, count(*) AS occurrences FROM raw_order_lines GROUP BY order_id, product_id HAVING count(*) > 1
