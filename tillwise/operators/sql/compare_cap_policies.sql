, grid AS (SELECT sub_category, CAST(floor(discount * 20 + 0.5) / 20 AS DECIMAL(4,2)) AS band, sum(profit) AS pro, sum(sales) AS rev
  FROM lines GROUP BY 1, 2 HAVING count(*) >= 200),
caps AS (SELECT sub_category, coalesce(max(band) FILTER (WHERE pro / nullif(rev, 0) >= 0), CAST(0.85 AS DECIMAL(4,2))) AS cap FROM grid GROUP BY 1),
y AS (SELECT l.*, c.cap FROM lines l JOIN caps c USING (sub_category) WHERE l.year = 2024),
f AS (SELECT * FROM lines WHERE year = 2024)
SELECT 'flat 30% cap' AS policy, count(*) FILTER (WHERE discount > 0.30) AS lines_repriced,
  count(DISTINCT order_id) FILTER (WHERE discount > 0.30) AS orders_touched,
  round(coalesce(sum(gross_list_value * (1 - 0.30) - sales) FILTER (WHERE discount > 0.30), 0), 2) AS upper_bound_gain FROM f
UNION ALL
SELECT 'per sub-category cap', count(*) FILTER (WHERE discount > cap), count(DISTINCT order_id) FILTER (WHERE discount > cap),
  round(coalesce(sum(gross_list_value * (1 - cap) - sales) FILTER (WHERE discount > cap), 0), 2) FROM y
