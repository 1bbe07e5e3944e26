, t AS (SELECT DISTINCT c.region, TRY_CAST(trim(r.year, ' ') AS INTEGER) AS year,
        CAST(CASE WHEN nullif(trim(r.units, ' '), '') = '000s' THEN TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) * 1000
             ELSE TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) END AS DECIMAL(16,2)) AS tgt,
        TRY_CAST(trim(r.revenue_target, ' ') AS DECIMAL(16,2)) AS raw, nullif(trim(r.units, ' '), '') AS u, nullif(trim(r.owner, ' '), '') AS o
      FROM raw_targets r JOIN region_crosswalk c ON c.raw_region = trim(r.region, ' ')),
u AS (SELECT user_name, min(role_name) AS role_name, bool_and(sees_customer_names) AS sees FROM user_regions GROUP BY 1),
v AS (SELECT user_name, bool_or(region IS NULL) AS sees_all, list(region) AS regions FROM user_regions GROUP BY 1),
fr AS (SELECT l.order_id, first(l.region ORDER BY l.region NULLS FIRST, l.state NULLS FIRST, l.city NULLS FIRST, l.postal_code NULLS FIRST, l.country NULLS FIRST) AS region
      FROM lines l WHERE l.order_id IN (SELECT order_id FROM fact_return) GROUP BY l.order_id),
lv AS (SELECT v.user_name, count(*) AS n, count(DISTINCT l.order_id) AS o, sum(l.sales) AS rev, sum(l.profit) AS pro FROM v JOIN lines l ON v.sees_all OR list_contains(v.regions, l.region) GROUP BY 1),
rv AS (SELECT v.user_name, count(*) AS ro FROM v JOIN fr ON v.sees_all OR list_contains(v.regions, fr.region) GROUP BY 1),
tv AS (SELECT v.user_name, sum(t.tgt) AS tt FROM v JOIN t ON v.sees_all OR list_contains(v.regions, t.region) GROUP BY 1)
SELECT u.user_name, u.role_name, u.sees AS sees_customer_names, coalesce(lv.n, 0) AS lines, coalesce(lv.o, 0) AS orders, round(lv.rev, 2) AS revenue,
  round(lv.pro, 2) AS profit, coalesce(rv.ro, 0) AS returned_orders, round(tv.tt, 2) AS target_total
FROM u LEFT JOIN lv USING (user_name) LEFT JOIN rv USING (user_name) LEFT JOIN tv USING (user_name)
