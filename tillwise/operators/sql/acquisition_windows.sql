, c AS (SELECT customer_id, min(order_date) AS fd, count(DISTINCT order_id) AS o, sum(sales) AS rev FROM lines GROUP BY 1),
w AS (SELECT CASE WHEN fd BETWEEN DATE '2022-10-01' AND DATE '2023-03-31' THEN '2022-10-01..2023-03-31'
                  WHEN fd BETWEEN DATE '2023-04-01' AND DATE '2023-09-30' THEN '2023-04-01..2023-09-30'
                  WHEN fd BETWEEN DATE '2023-10-01' AND DATE '2024-03-31' THEN '2023-10-01..2024-03-31' END AS acquisition_window, * FROM c)
SELECT acquisition_window, count(*) AS customers, round((avg(o)) + sign(avg(o)) * 1e-9, 3) AS avg_lifetime_orders, round((100.0 * (count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) * 1e-9, 1) AS pct_who_reordered,
  round((avg(rev)) + sign(avg(rev)) * 1e-9, 2) AS avg_lifetime_revenue
FROM w WHERE acquisition_window IS NOT NULL GROUP BY 1
