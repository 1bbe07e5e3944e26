-- Reference model in DuckDB SQL: staged, classified and clean order lines, the
-- product dimension, cleaned returns, the widened lines and the return fact.
-- Written independently of the Spark code as a test of it.
WITH staged AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit,
         first(source_file ORDER BY loaded_at, source_file) AS source_file,
         min(loaded_at) AS loaded_at
  FROM raw_order_lines
  GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region, city, state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
),
trimmed AS (
  SELECT *,
    nullif(trim(row_id, ' '), '') AS t_row_id,
    nullif(trim(order_id, ' '), '') AS t_order_id,
    nullif(trim(order_date, ' '), '') AS t_order_date,
    nullif(trim(ship_date, ' '), '') AS t_ship_date,
    nullif(trim(ship_mode, ' '), '') AS t_ship_mode,
    nullif(trim(customer_id, ' '), '') AS t_customer_id,
    nullif(trim(customer_name, ' '), '') AS t_customer_name,
    nullif(trim(segment, ' '), '') AS t_segment,
    nullif(trim(country_region, ' '), '') AS t_country_region,
    nullif(trim(city, ' '), '') AS t_city,
    nullif(trim(state, ' '), '') AS t_state,
    nullif(trim(postal_code, ' '), '') AS t_postal_code,
    nullif(trim(region, ' '), '') AS t_region,
    nullif(trim(product_id, ' '), '') AS t_product_id,
    nullif(trim(category, ' '), '') AS t_category,
    nullif(trim(sub_category, ' '), '') AS t_sub_category,
    nullif(trim(product_name, ' '), '') AS t_product_name,
    nullif(trim(sales, ' '), '') AS t_sales,
    nullif(trim(quantity, ' '), '') AS t_quantity,
    nullif(trim(discount, ' '), '') AS t_discount,
    nullif(trim(profit, ' '), '') AS t_profit
  FROM staged
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t_order_date, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(t_order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_order_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(t_order_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(t_order_date, '%d-%m-%Y') AS DATE) END AS p_order_date,
    CASE WHEN regexp_full_match(t_ship_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(t_ship_date, '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(t_ship_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t_ship_date, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(t_ship_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(t_ship_date, '%d-%m-%Y') AS DATE) END AS p_ship_date,
    CASE WHEN regexp_full_match(replace(t_sales, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(t_sales, ',', '') AS DECIMAL(14,4)) END AS p_sales,
    CASE WHEN regexp_full_match(replace(t_profit, ',', ''), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(replace(t_profit, ',', '') AS DECIMAL(14,4)) END AS p_profit,
    CASE WHEN regexp_full_match(t_quantity, '-?[0-9]+') THEN TRY_CAST(t_quantity AS INTEGER) END AS p_quantity,
    CASE WHEN regexp_full_match(t_discount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t_discount AS DECIMAL(6,4)) END AS p_discount
  FROM trimmed
),
classified AS (
  SELECT *,
    CASE WHEN t_order_id IS NULL THEN 'missing_order_id'
         WHEN t_customer_id IS NULL THEN 'missing_customer_id'
         WHEN t_product_id IS NULL THEN 'missing_product_id'
         WHEN t_order_date IS NULL THEN 'missing_order_date'
         WHEN (t_order_date IS NOT NULL AND p_order_date IS NULL) OR (t_ship_date IS NOT NULL AND p_ship_date IS NULL) OR (t_sales IS NOT NULL AND p_sales IS NULL) OR (t_profit IS NOT NULL AND p_profit IS NULL) OR (t_quantity IS NOT NULL AND p_quantity IS NULL) OR (t_discount IS NOT NULL AND p_discount IS NULL) THEN 'unparseable_value'
         WHEN p_sales = 0 AND p_quantity >= 1 THEN 'zero_sales_with_quantity'
         WHEN p_sales < 0 THEN 'negative_sales'
         WHEN p_quantity <= 0 THEN 'non_positive_quantity'
         WHEN p_discount < 0 OR p_discount > 1 THEN 'discount_out_of_range'
    END AS reject_reason
  FROM parsed
),
gross AS (
  SELECT *,
    CAST(p_sales * 10000 AS HUGEINT) AS s4,
    CAST((1 - p_discount) * 10000 AS HUGEINT) AS den
  FROM classified WHERE reject_reason IS NULL
),
clean AS (
  SELECT
    t_row_id AS src_row_id, t_order_id AS order_id, p_order_date AS order_date,
    CASE WHEN p_ship_date < p_order_date THEN NULL ELSE p_ship_date END AS ship_date,
    CASE WHEN p_order_date IS NULL OR p_ship_date IS NULL THEN NULL ELSE p_ship_date < p_order_date END AS ship_date_invalid,
    t_ship_mode AS ship_mode, t_customer_id AS customer_id, t_customer_name AS customer_name, t_segment AS segment,
    t_country_region AS country, t_city AS city, t_state AS state,
    CASE WHEN t_postal_code IS NULL THEN 'UNKNOWN' ELSE lpad(t_postal_code, 5, '0') END AS postal_code,
    array_to_string(list_transform(string_split(lower(t_region), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS region,
    t_product_id AS product_id, t_category AS category, t_sub_category AS sub_category, t_product_name AS product_name,
    p_sales AS sales, p_quantity AS quantity, p_discount AS discount, p_profit AS profit,
    CAST(CAST(CASE WHEN den = 0 THEN NULL
                   WHEN s4 >= 0 THEN (2 * s4 * 10000 + den) // (2 * den)
                   ELSE -((2 * (-s4) * 10000 + den) // (2 * den)) END AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(14,4)) AS gross_list_value,
    p_profit < 0 AS is_loss_making,
    source_file, loaded_at
  FROM gross
),
products AS (
  SELECT product_id, min(product_name) AS product_name, min(category) AS category, min(sub_category) AS sub_category
  FROM clean GROUP BY product_id
),
returns_clean AS (
  SELECT order_id, min(return_status) AS return_status
  FROM (SELECT trim(order_id, ' ') AS order_id, trim(return_status, ' ') AS return_status FROM raw_returns)
  WHERE order_id IS NOT NULL AND order_id <> ''
  GROUP BY order_id
),
lines AS (
  SELECT c.* EXCLUDE (product_name, category, sub_category),
         CAST(c.gross_list_value - c.sales AS DECIMAL(14,4)) AS discount_value,
         p.product_name, p.category, p.sub_category,
         c.order_id IN (SELECT order_id FROM returns_clean) AS is_returned,
         year(c.order_date) AS year, month(c.order_date) AS month_no, strftime(c.order_date, '%Y-%m') AS year_month,
         c.order_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31' AS in_calendar
  FROM clean c JOIN products p USING (product_id)
),
dated AS (SELECT * FROM lines WHERE in_calendar),
fact_return AS (
  SELECT l.order_id, r.return_status, min(l.order_date) AS date_key, count(*) AS order_lines,
         sum(l.sales) AS order_sales, sum(l.profit) AS order_profit
  FROM lines l JOIN returns_clean r ON l.order_id = r.order_id
  GROUP BY l.order_id, r.return_status
)
