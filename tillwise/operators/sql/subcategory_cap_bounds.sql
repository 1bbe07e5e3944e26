, grid AS (SELECT sub_category, CAST(floor(discount * 20 + 0.5) / 20 AS DECIMAL(4,2)) AS band, sum(profit) AS pro, sum(sales) AS rev
  FROM lines GROUP BY 1, 2 HAVING count(*) >= 200),
caps AS (SELECT sub_category, coalesce(max(band) FILTER (WHERE pro / nullif(rev, 0) >= 0), CAST(0.85 AS DECIMAL(4,2))) AS cap FROM grid GROUP BY 1),
y AS (SELECT l.*, c.cap FROM lines l JOIN caps c USING (sub_category) WHERE l.year = 2024),
hit AS (SELECT DISTINCT order_id FROM y WHERE discount > cap)
SELECT 'per sub-category cap at its own break-even' AS policy, count(*) FILTER (WHERE discount > cap) AS lines_repriced,
  (SELECT count(*) FROM hit) AS orders_touched, round((100.0 * ((SELECT count(*) FROM hit)) / nullif(count(DISTINCT order_id), 0)) + sign(100.0 * ((SELECT count(*) FROM hit)) / nullif(count(DISTINCT order_id), 0)) * 1e-9, 1) AS pct_of_orders,
  round(coalesce(sum(gross_list_value * (1 - cap) - sales) FILTER (WHERE discount > cap), 0), 2) AS upper_bound_gain,
  round(-coalesce(sum(profit) FILTER (WHERE order_id IN (SELECT order_id FROM hit)), 0), 2) AS lower_bound_gain
FROM y
