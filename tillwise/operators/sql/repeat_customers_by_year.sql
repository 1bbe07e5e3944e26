, c AS (SELECT year, customer_id, count(DISTINCT order_id) AS o FROM dated GROUP BY 1, 2)
SELECT year, count(*) AS customers, count(*) FILTER (WHERE o >= 2) AS repeat_customers,
  round(((count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) + sign((count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) * 1e-9, 4) AS repeat_rate FROM c GROUP BY year
