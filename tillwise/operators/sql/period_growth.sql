, y AS (SELECT year, sum(sales) AS rev, sum(profit) AS pro FROM dated GROUP BY year),
g AS (SELECT *, lag(rev) OVER (ORDER BY year) AS rev0, lag(pro) OVER (ORDER BY year) AS pro0,
       100.0 * pro / nullif(rev, 0) AS mp, lag(100.0 * pro / nullif(rev, 0)) OVER (ORDER BY year) AS mp0 FROM y)
SELECT year, round(rev, 2) AS revenue, round((100.0 * (rev - rev0) / nullif(rev0, 0)) + sign(100.0 * (rev - rev0) / nullif(rev0, 0)) * 1e-9, 1) AS revenue_growth_pct,
  round(pro, 2) AS profit, round((100.0 * (pro - pro0) / nullif(pro0, 0)) + sign(100.0 * (pro - pro0) / nullif(pro0, 0)) * 1e-9, 1) AS profit_growth_pct,
  round((mp) + sign(mp) * 1e-9, 2) AS margin_pct, round((mp - mp0) + sign(mp - mp0) * 1e-9, 2) AS margin_change_pp
FROM g
