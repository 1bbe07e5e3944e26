SELECT sub_category, CAST(floor(discount * 20 + 0.5) / 20 AS DECIMAL(4,2)) AS discount_band, count(*) AS lines,
  round(sum(sales), 2) AS revenue, round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct
FROM lines GROUP BY 1, 2 HAVING count(*) >= 200
