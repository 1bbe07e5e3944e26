, t AS (SELECT DISTINCT c.region, TRY_CAST(trim(r.year, ' ') AS INTEGER) AS year,
        CAST(CASE WHEN nullif(trim(r.units, ' '), '') = '000s' THEN TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) * 1000
             ELSE TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) END AS DECIMAL(16,2)) AS tgt,
        TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) AS raw, nullif(trim(r.units, ' '), '') AS u, nullif(trim(r.owner, ' '), '') AS o
      FROM raw_targets r JOIN region_crosswalk c ON c.raw_region = trim(r.region, ' ')),
regions AS (SELECT DISTINCT region FROM lines),
years AS (SELECT unnest([2021, 2022, 2023, 2024]) AS year),
grid AS (SELECT * FROM regions CROSS JOIN years)
SELECT CASE WHEN g.year IS NOT NULL THEN g.region ELSE t.region END AS region, coalesce(g.year, t.year) AS year,
  CASE WHEN t.region IS NOT NULL OR t.year IS NOT NULL THEN 'ok' ELSE 'NO TARGET SET' END AS status
FROM grid g FULL JOIN t ON g.region = t.region AND g.year = t.year
