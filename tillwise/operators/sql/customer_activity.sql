, a AS (
  SELECT year, count(DISTINCT customer_id) AS c, count(DISTINCT order_id) AS o, sum(sales) AS rev FROM dated GROUP BY year
  UNION ALL
  SELECT NULL AS year, count(DISTINCT customer_id), count(DISTINCT order_id), sum(sales) FROM lines)
SELECT year, c AS active_customers, o AS orders, round(((o) / nullif(c, 0)) + sign((o) / nullif(c, 0)) * 1e-9, 2) AS orders_per_customer, round(((rev) / nullif(c, 0)) + sign((rev) / nullif(c, 0)) * 1e-9, 2) AS revenue_per_customer
FROM a
