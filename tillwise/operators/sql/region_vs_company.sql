, r AS (SELECT region, sum(sales) FILTER (WHERE year = 2021) AS r0, sum(sales) FILTER (WHERE year = 2024) AS r1, sum(profit) FILTER (WHERE year = 2024) AS p1 FROM dated GROUP BY region),
c AS (SELECT sum(sales) FILTER (WHERE year = 2021) AS cr0, sum(sales) FILTER (WHERE year = 2024) AS cr1, sum(profit) FILTER (WHERE year = 2024) AS cp1 FROM dated)
SELECT region, round((100.0 * (r1 / nullif(r0, 0) - 1)) + sign(100.0 * (r1 / nullif(r0, 0) - 1)) * 1e-9, 1) AS revenue_growth_pct, round((100.0 * (cr1 / nullif(cr0, 0) - 1)) + sign(100.0 * (cr1 / nullif(cr0, 0) - 1)) * 1e-9, 1) AS company_growth_pct,
  round((100.0 * (r1 / nullif(r0, 0) - 1) - 100.0 * (cr1 / nullif(cr0, 0) - 1)) + sign(100.0 * (r1 / nullif(r0, 0) - 1) - 100.0 * (cr1 / nullif(cr0, 0) - 1)) * 1e-9, 1) AS growth_vs_company_pp,
  round((100.0 * (p1) / nullif(r1, 0)) + sign(100.0 * (p1) / nullif(r1, 0)) * 1e-9, 2) AS margin_current_pct, round((100.0 * (cp1) / nullif(cr1, 0)) + sign(100.0 * (cp1) / nullif(cr1, 0)) * 1e-9, 2) AS company_margin_current_pct,
  round((100.0 * p1 / nullif(r1, 0) - 100.0 * cp1 / nullif(cr1, 0)) + sign(100.0 * p1 / nullif(r1, 0) - 100.0 * cp1 / nullif(cr1, 0)) * 1e-9, 2) AS margin_vs_company_pp
FROM r CROSS JOIN c
