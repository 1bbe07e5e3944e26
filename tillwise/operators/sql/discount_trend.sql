SELECT year, round((100.0 * avg(discount)) + sign(100.0 * avg(discount)) * 1e-9, 2) AS avg_discount_pct_unweighted,
  round((100.0 * (sum(discount_value)) / nullif(sum(CASE WHEN discount_value IS NOT NULL THEN gross_list_value END), 0)) + sign(100.0 * (sum(discount_value)) / nullif(sum(CASE WHEN discount_value IS NOT NULL THEN gross_list_value END), 0)) * 1e-9, 2) AS avg_discount_pct_weighted,
  round(sum(discount_value), 2) AS discount_dollars,
  round((100.0 * (count(*) FILTER (WHERE discount = 0)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE discount = 0)) / nullif(count(*), 0)) * 1e-9, 1) AS pct_lines_no_discount,
  round((100.0 * (count(*) FILTER (WHERE discount >= 0.50)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE discount >= 0.50)) / nullif(count(*), 0)) * 1e-9, 1) AS pct_lines_deep,
  round((100.0 * (sum(sales) FILTER (WHERE discount >= 0.50)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(sales) FILTER (WHERE discount >= 0.50)) / nullif(sum(sales), 0)) * 1e-9, 1) AS pct_revenue_deep
FROM dated GROUP BY year
