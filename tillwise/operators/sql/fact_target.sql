, m AS (
  SELECT DISTINCT c.region, TRY_CAST(trim(t.year, ' ') AS INTEGER) AS year, TRY_CAST(trim(t.revenue_target, ' ') AS DECIMAL(16,2)) AS raw,
    nullif(trim(t.units, ' '), '') AS units, nullif(trim(t.owner, ' '), '') AS owner
  FROM raw_targets t JOIN region_crosswalk c ON c.raw_region = trim(t.region, ' '))
SELECT region, year, CAST(CASE WHEN units = '000s' THEN raw * 1000 ELSE raw END AS DECIMAL(16,2)) AS revenue_target,
  raw AS raw_target_as_supplied, coalesce(units, 'units') AS supplied_units, owner AS supplied_owner
FROM m
