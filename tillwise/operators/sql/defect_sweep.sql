, d AS (SELECT *, CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(order_date, ' '), '%d-%m-%Y') AS DATE) END AS od, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%m-%Y') AS DATE) END AS sd FROM raw_order_lines),
n AS (
  SELECT 'exact_duplicate_rows' AS check_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT row_id, order_id, order_date, product_id, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, category, sub_category, product_name, sales, quantity, discount, profit FROM raw_order_lines)) AS affected_rows FROM d
  UNION ALL SELECT 'order_date_outside_window', count(*) FROM d WHERE od NOT BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
  UNION ALL SELECT 'non_ascii_customer_name', count(*) FROM d WHERE strlen(customer_name) > length(customer_name)
  UNION ALL SELECT 'non_ascii_product_name', count(*) FROM d WHERE strlen(product_name) > length(product_name)
  UNION ALL SELECT 'region_not_canonical', count(*) FROM d WHERE region NOT IN ('West', 'East', 'Central', 'South')
  UNION ALL SELECT 'ship_before_order', count(*) FROM d WHERE sd < od
  UNION ALL SELECT 'postal_code_not_5_digits', count(*) FROM d WHERE NOT regexp_full_match(postal_code, '[0-9]{5}')
  UNION ALL SELECT 'thousands_separator', count(*) FROM d WHERE contains(sales, ',') OR contains(profit, ',')
)
SELECT * FROM n WHERE affected_rows > 0
