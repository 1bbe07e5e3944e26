SELECT year, count(*) AS lines, round(sum(sales), 2) AS revenue, round(sum(profit), 2) AS profit,
  round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct FROM dated WHERE discount >= 0.50 GROUP BY year
