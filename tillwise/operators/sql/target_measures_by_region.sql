, t AS (SELECT DISTINCT c.region, TRY_CAST(trim(r.year, ' ') AS INTEGER) AS year,
        CAST(CASE WHEN nullif(trim(r.units, ' '), '') = '000s' THEN TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) * 1000
             ELSE TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) END AS DECIMAL(16,2)) AS tgt,
        TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) AS raw, nullif(trim(r.units, ' '), '') AS u, nullif(trim(r.owner, ' '), '') AS o
      FROM raw_targets r JOIN region_crosswalk c ON c.raw_region = trim(r.region, ' ')),
regions AS (SELECT DISTINCT region FROM lines),
years AS (SELECT unnest([2021, 2022, 2023, 2024]) AS year),
a AS (SELECT region, year, sum(sales) AS rev FROM dated GROUP BY 1, 2),
ty AS (SELECT region, year, sum(tgt) AS tg FROM t WHERE year BETWEEN 2021 AND 2024 GROUP BY 1, 2),
cells AS (
  SELECT r.region, y.year, a.rev, ty.tg FROM regions r CROSS JOIN years y
    LEFT JOIN a ON a.region IS NOT DISTINCT FROM r.region AND a.year = y.year LEFT JOIN ty ON ty.region = r.region AND ty.year = y.year
  UNION ALL
  SELECT r.region, NULL, (SELECT sum(rev) FROM a WHERE a.region IS NOT DISTINCT FROM r.region), (SELECT sum(tg) FROM ty WHERE ty.region = r.region) FROM regions r)
SELECT region, year, round(rev, 2) AS revenue, round(tg, 2) AS revenue_target, round(((rev) / nullif(tg, 0)) + sign((rev) / nullif(tg, 0)) * 1e-9, 4) AS attainment, round(rev - tg, 2) AS variance,
  CASE WHEN tg IS NULL AND rev IS NOT NULL THEN 'No target set' WHEN rev IS NULL THEN 'No actuals' WHEN rev >= tg THEN 'Met' ELSE 'Missed' END AS status
FROM cells
