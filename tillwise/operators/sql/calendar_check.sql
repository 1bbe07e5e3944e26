, cal AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS d)
SELECT count(*) AS rows, min(d) AS first_day, max(d) AS last_day, CAST(max(d) - min(d) + 1 AS BIGINT) AS days_expected,
  count(*) - CAST(max(d) - min(d) + 1 AS BIGINT) AS gap_count, count(*) FILTER (WHERE year(d) IS NULL OR month(d) IS NULL) AS null_attrs,
  CASE WHEN count(*) = max(d) - min(d) + 1 AND count(*) FILTER (WHERE year(d) IS NULL OR month(d) IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict,
  (SELECT count(DISTINCT order_date) FROM clean WHERE order_date NOT IN (SELECT d FROM cal)) AS fact_dates_missing
FROM cal
