, a AS (SELECT (SELECT count(*) FROM fact_return) AS ro, count(DISTINCT order_id) AS o, count(*) AS n,
    count(*) FILTER (WHERE order_id IN (SELECT order_id FROM returns_clean)) AS lr FROM lines)
SELECT ro AS returned_orders, o AS total_orders, round((100.0 * (ro) / nullif(o, 0)) + sign(100.0 * (ro) / nullif(o, 0)) * 1e-9, 2) AS return_rate_pct_correct, lr AS lines_of_returned_orders,
  round((100.0 * (lr) / nullif(n, 0)) + sign(100.0 * (lr) / nullif(n, 0)) * 1e-9, 2) AS return_rate_pct_if_measured_on_lines, round(((lr) / nullif(ro, 0)) + sign((lr) / nullif(ro, 0)) * 1e-9, 2) AS inflation_factor FROM a
