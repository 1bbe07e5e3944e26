, b AS (SELECT CASE WHEN discount = 0 THEN 'sold at full price' ELSE 'sold at a discount' END AS bucket, * FROM lines WHERE year IN (2021, 2024))
SELECT bucket, round((100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2021)) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS margin_base_pct,
  round((100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) + sign(100.0 * (sum(profit) FILTER (WHERE year = 2024)) / nullif(sum(sales) FILTER (WHERE year = 2024), 0)) * 1e-9, 2) AS margin_current_pct,
  round((100.0 * sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - 100.0 * sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) + sign(100.0 * sum(profit) FILTER (WHERE year = 2024) / nullif(sum(sales) FILTER (WHERE year = 2024), 0) - 100.0 * sum(profit) FILTER (WHERE year = 2021) / nullif(sum(sales) FILTER (WHERE year = 2021), 0)) * 1e-9, 2) AS change_pp,
  round(sum(sales) FILTER (WHERE year = 2024), 2) AS revenue_current
FROM b GROUP BY bucket
