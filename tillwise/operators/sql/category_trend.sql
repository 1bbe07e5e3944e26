SELECT category, round(sum(sales) FILTER (WHERE year = 2021), 2) AS revenue_base, round(sum(sales) FILTER (WHERE year = 2024), 2) AS revenue_current,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS margin_base_pct, round((100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) * 1e-9, 2) AS margin_current_pct,
  round((100.0 * sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - 100.0 * sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - 100.0 * sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS margin_change_pp,
  round(sum(profit) FILTER (WHERE year = 2024) - sum(profit) FILTER (WHERE year = 2023), 2) AS profit_change_latest
FROM dated GROUP BY category
