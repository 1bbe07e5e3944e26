, m AS (SELECT year_month, sum(sales) AS rev, sum(profit) AS pro FROM dated GROUP BY year_month),
f AS (SELECT *, first(rev) OVER (ORDER BY year_month) AS rev1, first(pro) OVER (ORDER BY year_month) AS pro1 FROM m)
SELECT year_month, round((100.0 * (rev) / nullif(rev1, 0)) + sign(100.0 * (rev) / nullif(rev1, 0)) * 1e-9, 1) AS revenue_index, round((100.0 * (pro) / nullif(pro1, 0)) + sign(100.0 * (pro) / nullif(pro1, 0)) * 1e-9, 1) AS profit_index, round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 2) AS margin_pct FROM f
