, t AS (SELECT sum(sales) AS tr, sum(profit) AS tp FROM lines)
SELECT 'category' AS level, category, NULL AS sub_category, count(DISTINCT product_id) AS products, round(sum(sales), 2) AS revenue,
  round((100.0 * (sum(sales)) / nullif(max(tr), 0)) + sign(100.0 * (sum(sales)) / nullif(max(tr), 0)) * 1e-9, 1) AS pct_of_revenue, round(sum(profit), 2) AS profit, round((100.0 * (sum(profit)) / nullif(max(tp), 0)) + sign(100.0 * (sum(profit)) / nullif(max(tp), 0)) * 1e-9, 1) AS pct_of_profit,
  round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct, NULL AS avg_discount_pct
FROM lines CROSS JOIN t GROUP BY category
UNION ALL
SELECT 'sub_category', category, sub_category, NULL, round(sum(sales), 2), round((100.0 * (sum(sales)) / nullif(max(tr), 0)) + sign(100.0 * (sum(sales)) / nullif(max(tr), 0)) * 1e-9, 1), round(sum(profit), 2), NULL,
  round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2), round((100.0 * avg(discount)) + sign(100.0 * avg(discount)) * 1e-9, 2)
FROM lines CROSS JOIN t GROUP BY category, sub_category
