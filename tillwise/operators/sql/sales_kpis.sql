SELECT year, count(*) AS order_lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
  sum(quantity) AS units, round(sum(sales), 2) AS revenue, round(sum(profit), 2) AS profit,
  round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct,
  round(((sum(sales)) / nullif(count(DISTINCT order_id), 0)) + sign((sum(sales)) / nullif(count(DISTINCT order_id), 0)) * 1e-9, 2) AS aov,
  round((100.0 * avg(discount)) + sign(100.0 * avg(discount)) * 1e-9, 2) AS avg_discount_pct
FROM dated GROUP BY year
