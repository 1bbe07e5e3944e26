SELECT CAST(floor(discount * 20) / 20 AS DECIMAL(4,2)) AS discount_band, count(*) AS lines,
  round(sum(sales), 2) AS revenue, round(sum(profit), 2) AS profit, round(((sum(profit)) / nullif(sum(sales), 0)) + sign((sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 4) AS margin
FROM lines GROUP BY 1
