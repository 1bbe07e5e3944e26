, rs AS (SELECT region, year(order_date) AS y, sub_category, sum(sales) AS rr, sum(profit) AS rp FROM dated GROUP BY 1, 2, 3),
w AS (SELECT y, sub_category, sum(rr) / sum(sum(rr)) OVER (PARTITION BY y) AS w FROM rs GROUP BY 1, 2),
adj AS (SELECT region, rs.y, sum(w.w * rp / rr) / sum(w.w) AS adj FROM rs JOIN w ON w.y = rs.y AND w.sub_category IS NOT DISTINCT FROM rs.sub_category WHERE rr > 0 GROUP BY 1, 2),
act AS (SELECT region, y, sum(rp) / nullif(sum(rr), 0) AS act FROM rs GROUP BY 1, 2)
SELECT act.region, CAST(act.y AS INTEGER) AS year, round((100.0 * act) + sign(100.0 * act) * 1e-9, 2) AS actual_margin_pct, round((100.0 * adj) + sign(100.0 * adj) * 1e-9, 2) AS mix_adjusted_margin_pct, round((100.0 * (act - adj)) + sign(100.0 * (act - adj)) * 1e-9, 2) AS mix_effect_pp
FROM act LEFT JOIN adj ON adj.y = act.y AND adj.region IS NOT DISTINCT FROM act.region
