, g AS (SELECT region, year, sum(sales) AS rev, sum(profit) AS pro FROM dated GROUP BY region, year),
w AS (SELECT *, lag(rev) OVER (PARTITION BY region ORDER BY year) AS rev0, 100.0 * pro / nullif(rev, 0) AS mp,
        lag(100.0 * pro / nullif(rev, 0)) OVER (PARTITION BY region ORDER BY year) AS mp0 FROM g)
SELECT region, year, round(rev, 2) AS revenue, round((100.0 * (rev - rev0) / nullif(rev0, 0)) + sign(100.0 * (rev - rev0) / nullif(rev0, 0)) * 1e-9, 1) AS revenue_growth_pct, round(pro, 2) AS profit,
  round((mp) + sign(mp) * 1e-9, 2) AS margin_pct, round((mp - mp0) + sign(mp - mp0) * 1e-9, 2) AS margin_change_pp
FROM w
