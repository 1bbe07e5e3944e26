, g AS (
  SELECT 'raw_order_lines' AS table_name, 'order_id, product_id' AS grain, count(*) AS total_rows, count(DISTINCT (order_id, product_id)) AS distinct_keys FROM raw_order_lines
  UNION ALL SELECT 'raw_order_lines', 'row_id', count(*), count(DISTINCT (row_id, 1)) FROM raw_order_lines
  UNION ALL SELECT 'raw_returns', 'order_id', count(*), count(DISTINCT (order_id, 1)) FROM raw_returns
  UNION ALL SELECT 'raw_targets', 'region, year', count(*), count(DISTINCT (region, year)) FROM raw_targets)
SELECT *, total_rows - distinct_keys AS excess_rows FROM g
