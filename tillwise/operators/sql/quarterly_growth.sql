, q AS (SELECT year(order_date) * 4 + quarter(order_date) - 1 AS q, sum(sales) AS rev, sum(profit) AS pro FROM dated GROUP BY 1),
g AS (SELECT a.q, a.rev, a.pro, 100.0 * (a.rev - b.rev) / nullif(b.rev, 0) AS growth, 100.0 * (a.pro - b.pro) / nullif(b.pro, 0) AS profit_growth,
        100.0 * a.pro / nullif(a.rev, 0) AS margin, 100.0 * b.pro / nullif(b.rev, 0) AS margin0
      FROM q a LEFT JOIN q b ON b.q = a.q - 4)
SELECT concat(g.q // 4, '-Q', g.q % 4 + 1) AS year_quarter, round(g.rev, 2) AS revenue, round((g.growth) + sign(g.growth) * 1e-9, 1) AS revenue_yoy_pct,
  round((g.growth - p.growth) + sign(g.growth - p.growth) * 1e-9, 1) AS growth_change_pp, round(g.pro, 2) AS profit, round((g.profit_growth) + sign(g.profit_growth) * 1e-9, 1) AS profit_yoy_pct,
  round((g.margin) + sign(g.margin) * 1e-9, 2) AS margin_pct, round((g.margin - g.margin0) + sign(g.margin - g.margin0) * 1e-9, 2) AS margin_change_pp
FROM g LEFT JOIN g p ON p.q = g.q - 1
