, a AS (SELECT region, year, sum(sales) AS actual FROM dated GROUP BY region, year),
t AS (SELECT DISTINCT c.region, TRY_CAST(trim(r.year, ' ') AS INTEGER) AS year,
        CAST(CASE WHEN nullif(trim(r.units, ' '), '') = '000s' THEN TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) * 1000
             ELSE TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) END AS DECIMAL(16,2)) AS tgt,
        TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) AS raw, nullif(trim(r.units, ' '), '') AS u, nullif(trim(r.owner, ' '), '') AS o
      FROM raw_targets r JOIN region_crosswalk c ON c.raw_region = trim(r.region, ' '))
SELECT region, year, 'units' AS supplied_units, raw AS raw_target_as_supplied, tgt AS revenue_target, 'multiplied by 1,000' AS treatment FROM t WHERE false
UNION ALL
SELECT region, year, u, raw, tgt, 'multiplied by 1,000' FROM t WHERE u = '000s'
