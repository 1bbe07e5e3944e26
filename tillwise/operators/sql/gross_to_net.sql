, s AS (
  SELECT 1 AS step_no, 'Gross' AS step, sum(sales) AS r, sum(profit) AS p, true AS m FROM lines
  UNION ALL SELECT 2, 'Returns', -coalesce(sum(sales) FILTER (WHERE is_returned), 0), -coalesce(sum(profit) FILTER (WHERE is_returned), 0), false FROM lines
  UNION ALL SELECT 3, 'Net', sum(sales) FILTER (WHERE NOT is_returned), sum(profit) FILTER (WHERE NOT is_returned), true FROM lines)
SELECT step_no, step, round(r, 2) AS revenue, round(p, 2) AS profit, CASE WHEN m THEN round((100.0 * (p) / nullif(r, 0)) + sign(100.0 * (p) / nullif(r, 0)) * 1e-9, 2) END AS margin_pct FROM s
