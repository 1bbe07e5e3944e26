, m AS (SELECT year_month, year * 12 + month_no AS mi, sum(sales) AS rev, sum(profit) AS pro FROM dated GROUP BY ALL)
SELECT a.year_month, round(a.rev, 2) AS revenue, round(b.rev, 2) AS revenue_ly,
  round((100.0 * (a.rev - b.rev) / nullif(b.rev, 0)) + sign(100.0 * (a.rev - b.rev) / nullif(b.rev, 0)) * 1e-9, 1) AS revenue_yoy_pct, round(a.pro, 2) AS profit,
  round((100.0 * (a.pro - b.pro) / nullif(b.pro, 0)) + sign(100.0 * (a.pro - b.pro) / nullif(b.pro, 0)) * 1e-9, 1) AS profit_yoy_pct, round((100.0 * (a.pro) / nullif(a.rev, 0)) + sign(100.0 * (a.pro) / nullif(a.rev, 0)) * 1e-9, 2) AS margin_pct
FROM m a LEFT JOIN m b ON b.mi = a.mi - 12
