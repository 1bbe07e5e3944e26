, c AS (SELECT year, month_no, sum(sales) AS rev FROM dated GROUP BY year, month_no),
m AS (SELECT month_no, avg(rev) AS a FROM c GROUP BY month_no),
s AS (SELECT m.*, avg(a) OVER () AS mm, (SELECT avg(rev) FROM c) AS ca FROM m)
SELECT CAST(month_no AS INTEGER) AS month_no, strftime(make_date(2000, month_no, 1), '%b') AS month_name, round(a, 2) AS avg_month_revenue,
  round((100.0 * a / mm) + sign(100.0 * a / mm) * 1e-9, 1) AS seasonality_index, round((100.0 * a / mm - 100) + sign(100.0 * a / mm - 100) * 1e-9, 1) AS pct_vs_typical_month,
  round((100.0 * a / ca) + sign(100.0 * a / ca) * 1e-9, 1) AS seasonality_index_all_months
FROM s
