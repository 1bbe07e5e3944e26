SELECT CASE WHEN is_returned THEN 'returned' ELSE 'kept' END AS bucket, count(DISTINCT order_id) AS orders,
  round(((sum(sales)) / nullif(count(DISTINCT order_id), 0)) + sign((sum(sales)) / nullif(count(DISTINCT order_id), 0)) * 1e-9, 2) AS aov, round((100.0 * avg(discount)) + sign(100.0 * avg(discount)) * 1e-9, 2) AS avg_discount_pct,
  round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct, round((avg(quantity)) + sign(avg(quantity)) * 1e-9, 2) AS avg_units_per_line
FROM lines GROUP BY 1
