, o AS (SELECT order_id, year, sum(sales) AS v, sum(profit) AS p, count(*) AS n FROM dated GROUP BY 1, 2),
y AS (SELECT year, count(*) AS orders, avg(v) AS a, quantile_cont(v, 0.5) AS med, avg(n) AS l, avg(p) AS ap FROM o GROUP BY year),
w AS (SELECT *, lag(a) OVER (ORDER BY year) AS a0 FROM y)
SELECT year, orders, round((a) + sign(a) * 1e-9, 2) AS aov_mean, round((med) + sign(med) * 1e-9, 2) AS aov_median, round((l) + sign(l) * 1e-9, 2) AS avg_lines_per_order, round((ap) + sign(ap) * 1e-9, 2) AS avg_order_profit,
  round((100.0 * (a - a0) / nullif(a0, 0)) + sign(100.0 * (a - a0) / nullif(a0, 0)) * 1e-9, 1) AS aov_yoy_pct, (SELECT round((avg(sales)) + sign(avg(sales)) * 1e-9, 2) FROM dated) AS avg_line_value
FROM w
