, sc AS (SELECT sub_category, sum(sales) AS sr FROM lines GROUP BY 1),
w AS (SELECT sub_category, sr / sum(sr) OVER () AS w FROM sc),
rs AS (SELECT region, sub_category, sum(sales) AS rr, sum(profit) AS rp FROM lines GROUP BY 1, 2),
adj AS (SELECT region, sum(w.w * rp / rr) / sum(w.w) AS adj FROM rs JOIN w ON w.sub_category IS NOT DISTINCT FROM rs.sub_category WHERE rr > 0 GROUP BY 1),
act AS (SELECT region, sum(profit) / nullif(sum(sales), 0) AS act FROM lines GROUP BY 1)
SELECT act.region, round((100.0 * act) + sign(100.0 * act) * 1e-9, 2) AS actual_margin_pct, round((100.0 * adj) + sign(100.0 * adj) * 1e-9, 2) AS mix_adjusted_margin_pct, round((100.0 * (act - adj)) + sign(100.0 * (act - adj)) * 1e-9, 2) AS mix_effect_pp
FROM act LEFT JOIN adj ON adj.region IS NOT DISTINCT FROM act.region
