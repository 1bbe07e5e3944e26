, o AS (SELECT order_id, max(discount) AS md, sum(profit) AS op,
    sum(CASE WHEN discount > 0.30 THEN gross_list_value * (1 - 0.30) - sales END) AS og FROM lines GROUP BY order_id),
gp AS (SELECT coalesce(sum(og), 0) AS g, coalesce(sum(op) FILTER (WHERE md > 0.30), 0) AS p FROM o),
a AS (SELECT sum(sales) AS rev, sum(profit) AS pro, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce(sum(sales) FILTER (WHERE is_returned), 0) AS rr FROM lines),
r AS (SELECT count(*) AS ro FROM fact_return)
SELECT round(rev, 2) AS revenue, round(pro, 2) AS profit, round(((pro) / nullif(rev, 0)) + sign((pro) / nullif(rev, 0)) * 1e-9, 4) AS margin, round(((rev) / nullif(orders, 0)) + sign((rev) / nullif(orders, 0)) * 1e-9, 2) AS aov,
  orders, customers, round(((ro) / nullif(orders, 0)) + sign((ro) / nullif(orders, 0)) * 1e-9, 4) AS return_rate, round(rev - rr, 2) AS net_revenue,
  round(g, 2) AS recovery_upper, round(-p, 2) AS recovery_lower, round(g * 0.75 - p * 0.25, 2) AS recovery_at_survival,
  round(((p) / nullif(g + p, 0)) + sign((p) / nullif(g + p, 0)) * 1e-9, 4) AS breakeven_survival
FROM a CROSS JOIN r CROSS JOIN gp
