, grid AS (SELECT sub_category, CAST(floor(discount * 20 + 0.5) / 20 AS DECIMAL(4,2)) AS band, sum(profit) AS pro, sum(sales) AS rev
  FROM lines GROUP BY 1, 2 HAVING count(*) >= 200),
caps AS (SELECT sub_category, coalesce(max(band) FILTER (WHERE pro / nullif(rev, 0) >= 0), CAST(0.85 AS DECIMAL(4,2))) AS cap FROM grid GROUP BY 1),
y AS (SELECT * FROM lines WHERE year = 2024),
capped AS (
  SELECT 'flat 30% cap' AS option, CAST(0.30 AS DECIMAL(4,2)) AS cap, y.* FROM y
  UNION ALL SELECT 'per sub-category cap', c.cap, y.* FROM y JOIN caps c ON y.sub_category IS NOT DISTINCT FROM c.sub_category
),
hit AS (SELECT option, order_id FROM capped WHERE discount > cap GROUP BY ALL),
policies AS (
  SELECT o.option, (SELECT count(*) FROM hit h WHERE h.option = o.option) AS affected,
    (SELECT coalesce(sum(gross_list_value * (1 - cap) - sales), 0) FROM capped c WHERE c.option = o.option AND discount > cap) AS g,
    (SELECT coalesce(sum(profit), 0) FROM capped c JOIN hit h USING (option, order_id) WHERE c.option = o.option) AS p
  FROM (VALUES ('flat 30% cap'), ('per sub-category cap')) o(option)
),
full_price AS (SELECT region, count(DISTINCT order_id) AS affected, sum(sales) AS rev, coalesce(sum(profit), 0) AS pro FROM y WHERE discount = 0 GROUP BY 1 HAVING sum(sales) > 0),
cust AS (SELECT customer_id, DATE '2024-12-31' - max(order_date) AS quiet, count(DISTINCT order_id) AS orders, sum(sales) AS rev, sum(profit) AS pro FROM lines GROUP BY 1),
scored AS (SELECT *, ntile(5) OVER (ORDER BY quiet, customer_id) AS r, ntile(5) OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS m FROM cust)
SELECT 1 AS decision_no, option, affected, round(g, 2) AS upper_gain, round(-p, 2) AS lower_gain, round(p / nullif(g + p, 0) + sign(p / nullif(g + p, 0)) * 1e-9, 4) AS breakeven_survival FROM policies
UNION ALL SELECT 2, region, affected, round((SELECT max(pro / rev) FROM full_price) * rev - pro + 1e-7, 2), NULL, NULL FROM full_price
UNION ALL SELECT 3, 'win back 10%', count(*), round(coalesce(sum(pro), 0) * 0.1 + sign(coalesce(sum(pro), 0)) * 1e-7, 2), NULL, NULL FROM scored WHERE r >= 4 AND m <= 2
