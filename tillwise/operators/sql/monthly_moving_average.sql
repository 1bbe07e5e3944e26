, months AS (SELECT DISTINCT strftime(d, '%Y-%m') AS year_month, year(d) * 12 + month(d) AS mi
    FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d)),
r AS (SELECT year_month, sum(sales) AS rev FROM dated GROUP BY year_month),
j AS (SELECT m.year_month, m.mi, coalesce(r.rev, 0) AS rev FROM months m LEFT JOIN r USING (year_month))
SELECT year_month, round(rev, 2) AS revenue, round(lag(rev) OVER (ORDER BY mi), 2) AS prev_month_revenue,
  round((avg(rev) OVER (ORDER BY mi ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) + sign(avg(rev) OVER (ORDER BY mi ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) * 1e-9, 2) AS moving_avg_3m
FROM j
