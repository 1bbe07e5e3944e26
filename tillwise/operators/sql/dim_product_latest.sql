, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, order_id DESC NULLS LAST, src_row_id DESC NULLS LAST, ship_date DESC NULLS LAST,
    ship_date_invalid DESC NULLS LAST, ship_mode DESC NULLS LAST, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST,
    city DESC NULLS LAST, state DESC NULLS LAST, postal_code DESC NULLS LAST, region DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST, product_name DESC NULLS LAST) AS n
  FROM clean
)
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, category, sub_category FROM ranked WHERE n = 1
