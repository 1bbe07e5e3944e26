, caps AS (SELECT unnest([0.50, 0.40, 0.30, 0.25, 0.20, 0.15]::DECIMAL(4,2)[]) AS cap),
tot AS (SELECT count(DISTINCT order_id) AS orders, sum(sales) AS rev FROM lines)
SELECT c.cap, count(l.order_id) AS lines_above_cap, count(DISTINCT l.order_id) AS orders_touched,
  round((100.0 * (count(DISTINCT l.order_id)) / nullif(max(t.orders), 0)) + sign(100.0 * (count(DISTINCT l.order_id)) / nullif(max(t.orders), 0)) * 1e-9, 1) AS pct_of_orders,
  round(coalesce(sum(l.sales), 0), 2) AS revenue_above_cap, round((100.0 * (coalesce(sum(l.sales), 0)) / nullif(max(t.rev), 0)) + sign(100.0 * (coalesce(sum(l.sales), 0)) / nullif(max(t.rev), 0)) * 1e-9, 1) AS pct_of_revenue,
  round(coalesce(sum(l.profit), 0), 2) AS profit_above_cap
FROM caps c CROSS JOIN tot t LEFT JOIN lines l ON l.discount > c.cap
GROUP BY c.cap
