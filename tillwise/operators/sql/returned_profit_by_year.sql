SELECT CAST(year(date_key) AS INTEGER) AS year, count(*) AS returned_orders, round(sum(order_sales), 2) AS revenue_on_returned_orders,
  round(sum(order_profit), 2) AS profit_on_returned_orders, round((100.0 * (sum(order_profit)) / nullif(sum(order_sales), 0)) + sign(100.0 * (sum(order_profit)) / nullif(sum(order_sales), 0)) * 1e-9, 2) AS margin_on_returned_pct
FROM fact_return WHERE date_key BETWEEN DATE '2021-01-01' AND DATE '2024-12-31' GROUP BY 1
