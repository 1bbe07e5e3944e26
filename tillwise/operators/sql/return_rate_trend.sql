, yo AS (SELECT strftime(order_date, '%Y') AS period, count(DISTINCT order_id) AS orders FROM dated GROUP BY 1),
mo AS (SELECT strftime(order_date, '%Y-%m') AS period, count(DISTINCT order_id) AS orders FROM dated GROUP BY 1),
fr AS (SELECT * FROM fact_return WHERE date_key BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'),
yr AS (SELECT strftime(date_key, '%Y') AS period, count(*) AS ro, sum(order_sales) AS rs FROM fr GROUP BY 1),
mr AS (SELECT strftime(date_key, '%Y-%m') AS period, count(*) AS ro FROM fr GROUP BY 1)
SELECT 'year' AS grain, yo.period, yo.orders, coalesce(yr.ro, 0) AS returned_orders, round((100.0 * (coalesce(yr.ro, 0)) / nullif(yo.orders, 0)) + sign(100.0 * (coalesce(yr.ro, 0)) / nullif(yo.orders, 0)) * 1e-9, 2) AS return_rate_pct,
  round(yr.rs, 2) AS returned_revenue FROM yo LEFT JOIN yr USING (period)
UNION ALL
SELECT 'month', mo.period, mo.orders, coalesce(mr.ro, 0), round((100.0 * (coalesce(mr.ro, 0)) / nullif(mo.orders, 0)) + sign(100.0 * (coalesce(mr.ro, 0)) / nullif(mo.orders, 0)) * 1e-9, 2), NULL FROM mo LEFT JOIN mr USING (period)
