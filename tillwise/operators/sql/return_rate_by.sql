, g AS (
  SELECT 'sub_category' AS dimension, category, sub_category AS group_value, count(DISTINCT order_id) AS ot,
    count(DISTINCT order_id) FILTER (WHERE is_returned) AS ro, sum(sales) FILTER (WHERE is_returned) AS rr, sum(sales) AS rev
  FROM lines GROUP BY category, sub_category
  UNION ALL
  SELECT 'region', NULL, region, count(DISTINCT order_id), count(DISTINCT order_id) FILTER (WHERE is_returned),
    sum(sales) FILTER (WHERE is_returned), sum(sales) FROM lines GROUP BY region)
SELECT dimension, category, group_value, ot AS orders_touching, ro AS returned_orders, round((100.0 * (ro) / nullif(ot, 0)) + sign(100.0 * (ro) / nullif(ot, 0)) * 1e-9, 2) AS return_rate_pct,
  round(rr, 2) AS revenue_on_returned_orders, round((100.0 * (rr) / nullif(rev, 0)) + sign(100.0 * (rr) / nullif(rev, 0)) * 1e-9, 2) AS pct_revenue_returned
FROM g
