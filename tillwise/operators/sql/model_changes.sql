, d AS (SELECT *, loaded_at < TIMESTAMP '2025-02-01' AS old FROM clean),
customers AS (
  SELECT coalesce(bool_or(old), false) AS was, (min(customer_name) FILTER (old), min(segment) FILTER (old)) IS DISTINCT FROM (min(customer_name), min(segment)) AS differs
  FROM d GROUP BY customer_id
),
products_seen AS (
  SELECT bool_or(old) AS was, (min(product_name) FILTER (old), min(category) FILTER (old), min(sub_category) FILTER (old)) IS DISTINCT FROM (min(product_name), min(category), min(sub_category)) AS differs
  FROM d GROUP BY product_id
),
places AS (SELECT bool_or(old) AS was, false AS differs FROM d GROUP BY country, region, state, city, postal_code),
returned AS (
  SELECT bool_or(old) AS was, (min(order_date) FILTER (old), count(*) FILTER (old)) IS DISTINCT FROM (min(order_date), count(*)) AS differs
  FROM d WHERE order_id IN (SELECT order_id FROM returns_clean) GROUP BY order_id
),
targets AS (
  SELECT DISTINCT c.region, TRY_CAST(trim(t.year, ' ') AS INTEGER), TRY_CAST(trim(t.revenue_target, ' ') AS DECIMAL(16,2)), nullif(trim(t.units, ' '), ''), nullif(trim(t.owner, ' '), '')
  FROM raw_targets t JOIN region_crosswalk c ON trim(t.region, ' ') = c.raw_region
),
seen AS (
  SELECT 'dim_date' AS table_name, true AS was, false AS differs FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY)
  UNION ALL SELECT 'dim_customer', * FROM customers
  UNION ALL SELECT 'dim_product', * FROM products_seen
  UNION ALL SELECT 'dim_geography', * FROM places
  UNION ALL SELECT 'fact_order_line', old, false FROM d
  UNION ALL SELECT 'fact_return', * FROM returned
  UNION ALL SELECT 'fact_target', true, false FROM targets
)
SELECT table_name, count(*) FILTER (was) AS rows_before, count(*) AS rows_after, count(*) FILTER (NOT was) AS rows_added,
  CAST(0 AS BIGINT) AS rows_removed, count(*) FILTER (was AND differs) AS rows_changed
FROM seen GROUP BY table_name
