, r AS (SELECT region, count(DISTINCT order_id) AS o, count(DISTINCT customer_id) AS c, sum(sales) AS rev,
  sum(profit) AS pro, avg(discount) AS d FROM lines GROUP BY region)
SELECT region, o AS orders, c AS customers, round(rev, 2) AS revenue, round((100.0 * (rev) / nullif(sum(rev) OVER (), 0)) + sign(100.0 * (rev) / nullif(sum(rev) OVER (), 0)) * 1e-9, 1) AS pct_of_revenue,
  round(pro, 2) AS profit, round((100.0 * (pro) / nullif(sum(pro) OVER (), 0)) + sign(100.0 * (pro) / nullif(sum(pro) OVER (), 0)) * 1e-9, 1) AS pct_of_profit, round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 2) AS margin_pct,
  round((100.0 * d) + sign(100.0 * d) * 1e-9, 2) AS avg_discount_pct, round(((rev) / nullif(o, 0)) + sign((rev) / nullif(o, 0)) * 1e-9, 2) AS aov
FROM r
