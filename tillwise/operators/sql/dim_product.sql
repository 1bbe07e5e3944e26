SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, product_name, category, sub_category FROM products
