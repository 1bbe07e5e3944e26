, r AS (SELECT region, count(DISTINCT customer_id) AS cu, count(DISTINCT order_id) AS od, sum(sales) AS rev, sum(profit) AS pro, avg(discount) AS d FROM lines GROUP BY region),
t AS (SELECT *, sum(rev) OVER () AS tr, sum(pro) OVER () AS tp, sum(cu) OVER () AS tc, sum(od) OVER () AS tn FROM r)
SELECT region, round((100.0 * (rev) / nullif(tr, 0)) + sign(100.0 * (rev) / nullif(tr, 0)) * 1e-9, 1) AS pct_of_revenue, round((100.0 * (pro) / nullif(tp, 0)) + sign(100.0 * (pro) / nullif(tp, 0)) * 1e-9, 1) AS pct_of_profit, round((100.0 * (cu) / nullif(tc, 0)) + sign(100.0 * (cu) / nullif(tc, 0)) * 1e-9, 1) AS pct_of_customers,
  round((100.0 * (od) / nullif(tn, 0)) + sign(100.0 * (od) / nullif(tn, 0)) * 1e-9, 1) AS pct_of_orders, round(((rev) / nullif(cu, 0)) + sign((rev) / nullif(cu, 0)) * 1e-9, 2) AS revenue_per_customer, round(((od) / nullif(cu, 0)) + sign((od) / nullif(cu, 0)) * 1e-9, 2) AS orders_per_customer,
  round((100.0 * d) + sign(100.0 * d) * 1e-9, 2) AS avg_discount_pct, round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 2) AS margin_pct,
  round((100.0 * rev / tr - 100.0 * pro / tp) + sign(100.0 * rev / tr - 100.0 * pro / tp) * 1e-9, 1) AS revenue_minus_profit_share_pp
FROM t
