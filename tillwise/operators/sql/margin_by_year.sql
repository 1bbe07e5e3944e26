SELECT category, sub_category,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS margin_2021_pct,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2022)) / nullif(sum(sales) FILTER (WHERE year = 2022), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2022)) / nullif(sum(sales) FILTER (WHERE year = 2022), 0)) * 1e-9, 2) AS margin_2022_pct,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2023)) / nullif(sum(sales) FILTER (WHERE year = 2023), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2023)) / nullif(sum(sales) FILTER (WHERE year = 2023), 0)) * 1e-9, 2) AS margin_2023_pct,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) * 1e-9, 2) AS margin_2024_pct,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0))) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0))) * 1e-9, 2) AS change_pp
FROM dated GROUP BY category, sub_category
