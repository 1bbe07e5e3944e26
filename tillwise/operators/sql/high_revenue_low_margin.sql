, p AS (SELECT product_id, min(product_name) AS nm, min(sub_category) AS sub_category, count(*) AS n, sum(sales) AS rev, sum(profit) AS pro,
    avg(discount) AS d FROM lines GROUP BY 1 HAVING count(*) >= 50),
pm AS (SELECT *, pro / nullif(rev, 0) AS m FROM p),
cuts AS (SELECT quantile_cont(rev, 0.5) AS cr, quantile_cont(m, 0.5) AS cm FROM pm),
qd AS (SELECT pm.*, CASE WHEN rev >= cr AND m >= cm THEN '1 high rev / high margin' WHEN rev >= cr THEN '2 HIGH REV / LOW MARGIN'
    WHEN m >= cm THEN '3 low rev / high margin' ELSE '4 low rev / low margin' END AS quadrant, cr, cm FROM pm CROSS JOIN cuts),
r AS (SELECT row_number() OVER (ORDER BY m, product_id) AS rk, * FROM qd WHERE rev >= cr AND m < cm)
SELECT CAST(rk AS INTEGER) AS rank_no, product_id, left(nm, 45) AS product, sub_category, round(rev, 2) AS revenue, round(pro, 2) AS profit,
  round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 2) AS margin_pct, round((100.0 * d) + sign(100.0 * d) * 1e-9, 1) AS avg_discount_pct FROM r WHERE rk <= 20
