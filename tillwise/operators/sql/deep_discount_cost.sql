SELECT count(*) AS lines, count(DISTINCT order_id) AS orders_affected, round(sum(sales), 2) AS revenue,
  round(sum(profit), 2) AS profit, round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct,
  round(sum(profit) / 4, 2) AS profit_per_year_avg, round(sum(discount_value), 2) AS discount_given_away
FROM lines WHERE discount >= 0.50
