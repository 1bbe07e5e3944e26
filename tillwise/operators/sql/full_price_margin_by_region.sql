SELECT region, round((100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS full_price_margin_base_pct,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) * 1e-9, 2) AS full_price_margin_current_pct,
  round((100.0 * sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - 100.0 * sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - 100.0 * sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS change_pp
FROM lines WHERE discount = 0 AND year IN (2021, 2024) GROUP BY region
