, g AS (SELECT region, sum(sales) FILTER (WHERE year = 2021) AS r0, sum(sales) FILTER (WHERE year = 2024) AS r1
  FROM dated WHERE year IN (2021, 2024) GROUP BY region)
SELECT region, round(r0, 2) AS revenue_base, round(r1, 2) AS revenue_current,
  CASE WHEN r0 > 0 AND r1 > 0 THEN (pow(CAST(r1 AS DOUBLE) / CAST(r0 AS DOUBLE), 1.0 / 3) - 1) * 100 END AS cagr_pct FROM g
