SELECT 'raw_order_lines' AS table_name, count(*) AS total_rows, min(order_date) AS min_order_date_text, max(order_date) AS max_order_date_text FROM raw_order_lines
UNION ALL SELECT 'raw_returns', count(*), NULL, NULL FROM raw_returns
UNION ALL SELECT 'raw_targets', count(*), NULL, NULL FROM raw_targets
