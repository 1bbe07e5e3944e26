, p AS (SELECT product_id, min(product_name) AS product_name, min(sub_category) AS sub_category, count(*) AS lines,
  sum(sales) AS rev, sum(profit) AS pro, avg(discount) AS d FROM lines GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY pro, product_id) AS INTEGER) AS rank_no, product_id, left(product_name, 45) AS product, sub_category,
  lines, round(rev, 2) AS revenue, round(pro, 2) AS profit, round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 2) AS margin_pct, round((100.0 * d) + sign(100.0 * d) * 1e-9, 1) AS avg_discount_pct
FROM p WHERE pro < 0 AND lines >= 50 ORDER BY rank_no LIMIT 20
