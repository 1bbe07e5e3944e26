, months AS (SELECT DISTINCT strftime(d, '%Y-%m') AS year_month, year(d) AS y, year(d) * 12 + month(d) AS mi
    FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d)),
m AS (SELECT year_month, sum(sales) AS rev, sum(profit) AS pro, count(DISTINCT order_date) AS days FROM dated GROUP BY 1),
j AS (SELECT s.*, m.rev, m.pro, m.days FROM months s LEFT JOIN m USING (year_month)),
w AS (SELECT a.*, b.rev AS rev_ly, b.pro AS pro_ly,
        sum(a.rev) OVER (PARTITION BY a.y ORDER BY a.mi ROWS UNBOUNDED PRECEDING) AS ytd,
        sum(a.rev) OVER (ORDER BY a.mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS r12,
        sum(a.rev) OVER (ORDER BY a.mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3,
        sum(a.days) OVER (ORDER BY a.mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS d3
      FROM j a LEFT JOIN j b ON b.mi = a.mi - 12)
SELECT year_month, round(rev, 2) AS revenue, round(rev_ly, 2) AS revenue_ly, round(rev - rev_ly, 2) AS revenue_yoy,
  round(((rev - rev_ly) / nullif(rev_ly, 0)) + sign((rev - rev_ly) / nullif(rev_ly, 0)) * 1e-9, 4) AS revenue_yoy_pct, round(((pro_ly) / nullif(rev_ly, 0)) + sign((pro_ly) / nullif(rev_ly, 0)) * 1e-9, 4) AS margin_ly,
  round((100.0 * (pro / nullif(rev, 0) - pro_ly / nullif(rev_ly, 0))) + sign(100.0 * (pro / nullif(rev, 0) - pro_ly / nullif(rev_ly, 0))) * 1e-9, 2) AS margin_change_pp,
  round(ytd, 2) AS revenue_ytd, round(r12, 2) AS revenue_rolling_12m, round(((r3) / nullif(d3, 0)) + sign((r3) / nullif(d3, 0)) * 1e-9, 2) AS revenue_3m_daily_avg
FROM w
