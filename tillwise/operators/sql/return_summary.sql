, r AS (SELECT count(*) AS ro, sum(order_sales) AS rs, sum(order_profit) AS rp FROM fact_return),
t AS (SELECT count(DISTINCT order_id) AS o, sum(sales) AS rev FROM lines)
SELECT ro AS returned_orders, o AS total_orders, round((100.0 * (ro) / nullif(o, 0)) + sign(100.0 * (ro) / nullif(o, 0)) * 1e-9, 2) AS return_rate_pct, round(rs, 2) AS returned_revenue,
  round(rp, 2) AS returned_profit, round((100.0 * (rs) / nullif(rev, 0)) + sign(100.0 * (rs) / nullif(rev, 0)) * 1e-9, 2) AS pct_of_revenue_returned
FROM r CROSS JOIN t
