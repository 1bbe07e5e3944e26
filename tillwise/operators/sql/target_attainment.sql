, a AS (SELECT region, year, sum(sales) AS actual FROM dated GROUP BY region, year),
t AS (SELECT DISTINCT c.region, TRY_CAST(trim(r.year, ' ') AS INTEGER) AS year,
        CAST(CASE WHEN nullif(trim(r.units, ' '), '') = '000s' THEN TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) * 1000
             ELSE TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) END AS DECIMAL(16,2)) AS tgt,
        TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) AS raw, nullif(trim(r.units, ' '), '') AS u, nullif(trim(r.owner, ' '), '') AS o
      FROM raw_targets r JOIN region_crosswalk c ON c.raw_region = trim(r.region, ' ')),
p AS (SELECT t.region, t.year, t.tgt, a.actual FROM t JOIN a ON a.region = t.region AND a.year = t.year)
SELECT region, count(*) AS years_with_a_target, count(*) FILTER (WHERE actual >= tgt) AS years_met, round(sum(tgt), 2) AS total_target,
  round(sum(actual), 2) AS total_actual, round((100.0 * (sum(actual)) / nullif(sum(tgt), 0)) + sign(100.0 * (sum(actual)) / nullif(sum(tgt), 0)) * 1e-9, 1) AS attainment_pct,
  round((100.0 * (sum(actual) FILTER (WHERE year = 2024)) / nullif(sum(tgt) FILTER (WHERE year = 2024), 0)) + sign(100.0 * (sum(actual) FILTER (WHERE year = 2024)) / nullif(sum(tgt) FILTER (WHERE year = 2024), 0)) * 1e-9, 1) AS attainment_current_pct
FROM p GROUP BY region
