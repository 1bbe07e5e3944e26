, c AS (SELECT customer_id, count(DISTINCT order_id) AS o FROM lines GROUP BY customer_id),
b AS (SELECT CASE WHEN o = 1 THEN '1 order' WHEN o = 2 THEN '2 orders' WHEN o BETWEEN 3 AND 5 THEN '3-5 orders'
  WHEN o BETWEEN 6 AND 10 THEN '6-10 orders' ELSE '11+ orders' END AS frequency_band, o FROM c)
SELECT frequency_band, count(*) AS customers, round((100.0 * (count(*)) / nullif(sum(count(*)) OVER (), 0)) + sign(100.0 * (count(*)) / nullif(sum(count(*)) OVER (), 0)) * 1e-9, 1) AS pct_of_customers, sum(o) AS orders
FROM b GROUP BY frequency_band
