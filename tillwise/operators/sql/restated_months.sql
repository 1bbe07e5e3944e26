, a AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, coalesce(sales, 0) AS sales, profit, strftime(loaded_at, '%Y-%m') AS arrived,
    loaded_at < date_trunc('month', order_date) + INTERVAL 2 MONTH AS in_time
  FROM clean WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
),
g AS (
  SELECT year_month, coalesce(sum(sales) FILTER (in_time), 0) AS r0, sum(profit) FILTER (in_time) AS p0, sum(sales) AS r1, sum(profit) AS p1, count(*) FILTER (NOT in_time) AS late, max(arrived) AS last_arrival
  FROM a GROUP BY 1
)
SELECT year_month, round(r0, 2) AS revenue_first, round(r1, 2) AS revenue_now, round(100 * (r1 - r0) / nullif(r0, 0) + sign(r1 - r0) * 1e-9, 2) AS revenue_change_pct,
  round(p0 / nullif(r0, 0) + sign(p0) * 1e-9, 4) AS margin_first, round(p1 / nullif(r1, 0) + sign(p1) * 1e-9, 4) AS margin_now, late AS late_lines, last_arrival
FROM g
