, g AS (SELECT category, sub_category, sum(sales) FILTER (WHERE year = 2023) AS r0, sum(profit) FILTER (WHERE year = 2023) AS p0, sum(sales) FILTER (WHERE year = 2024) AS r1, sum(profit) FILTER (WHERE year = 2024) AS p1
  FROM lines WHERE year IN (2023, 2024) GROUP BY category, sub_category),
t AS (SELECT *, sum(p1 - p0) OVER () AS tot FROM g)
SELECT category, sub_category, round(r1 - r0, 2) AS revenue_change, round(p1 - p0, 2) AS profit_change,
  round((100.0 * (p1 - p0) / nullif(tot, 0)) + sign(100.0 * (p1 - p0) / nullif(tot, 0)) * 1e-9, 1) AS pct_of_total_profit_change, round((100.0 * (p0) / nullif(r0, 0)) + sign(100.0 * (p0) / nullif(r0, 0)) * 1e-9, 2) AS margin_prior_pct, round((100.0 * (p1) / nullif(r1, 0)) + sign(100.0 * (p1) / nullif(r1, 0)) * 1e-9, 2) AS margin_current_pct,
  round((100.0 * p1 / nullif(r1, 0) - 100.0 * p0 / nullif(r0, 0)) + sign(100.0 * p1 / nullif(r1, 0) - 100.0 * p0 / nullif(r0, 0)) * 1e-9, 2) AS margin_change_pp
FROM t
