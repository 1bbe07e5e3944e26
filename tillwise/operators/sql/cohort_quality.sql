, c AS (SELECT customer_id, min(order_date) AS fd, count(DISTINCT order_id) AS o, sum(sales) AS rev FROM lines GROUP BY 1)
SELECT CAST(year(fd) AS INTEGER) AS cohort_year, count(*) AS customers_acquired, round((avg(o)) + sign(avg(o)) * 1e-9, 2) AS avg_lifetime_orders, round((avg(rev)) + sign(avg(rev)) * 1e-9, 2) AS avg_lifetime_revenue,
  round((100.0 * (count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) * 1e-9, 1) AS pct_who_reordered,
  round((avg(o / greatest(1.0, (DATE '2024-12-31' - fd) / 30.44))) + sign(avg(o / greatest(1.0, (DATE '2024-12-31' - fd) / 30.44))) * 1e-9, 3) AS orders_per_month_exposed
FROM c GROUP BY 1
