SELECT year, round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_all_pct,
  round((100.0 * (sum(profit) FILTER (WHERE category IS DISTINCT FROM 'Furniture')) / nullif(sum(sales) FILTER (WHERE category IS DISTINCT FROM 'Furniture'), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE category IS DISTINCT FROM 'Furniture')) / nullif(sum(sales) FILTER (WHERE category IS DISTINCT FROM 'Furniture'), 0)) * 1e-9, 2) AS margin_excluding_pct
FROM dated GROUP BY year
