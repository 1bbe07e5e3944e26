, c AS (SELECT customer_id, count(DISTINCT order_id) AS o, count(*) AS n, sum(sales) AS rev FROM lines GROUP BY customer_id)
SELECT count(*) AS customers, count(*) FILTER (WHERE o >= 2) AS repeat_customers,
  round((100.0 * (count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE o >= 2)) / nullif(count(*), 0)) * 1e-9, 1) AS repeat_rate_pct,
  round((100.0 * (sum(rev) FILTER (WHERE o >= 2)) / nullif(sum(rev), 0)) + sign(100.0 * (sum(rev) FILTER (WHERE o >= 2)) / nullif(sum(rev), 0)) * 1e-9, 1) AS pct_revenue_from_repeat,
  round((100.0 * (count(*) FILTER (WHERE n >= 2)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE n >= 2)) / nullif(count(*), 0)) * 1e-9, 1) AS wrong_repeat_rate_on_lines
FROM c
