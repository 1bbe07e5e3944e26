, p AS (SELECT product_id, min(product_name) AS product_name, min(sub_category) AS sub_category, sum(sales) AS rev, sum(profit) AS pro FROM lines GROUP BY 1),
r AS (
  SELECT 'revenue' AS order_by, row_number() OVER (ORDER BY rev DESC NULLS LAST, product_id) AS rk, * FROM p
  UNION ALL SELECT 'profit', row_number() OVER (ORDER BY pro DESC NULLS LAST, product_id), * FROM p
  UNION ALL SELECT 'margin', row_number() OVER (ORDER BY CAST(pro AS DOUBLE) / rev DESC NULLS LAST, product_id), * FROM p WHERE rev <> 0)
SELECT order_by, CAST(rk AS INTEGER) AS rank_no, product_id, left(product_name, 50) AS product, sub_category, round(rev, 2) AS revenue,
  round(pro, 2) AS profit, round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 2) AS margin_pct
FROM r WHERE rk <= 15
