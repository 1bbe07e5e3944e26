, c AS (SELECT region, sub_category, sum(sales) AS rev, sum(profit) AS pro FROM lines GROUP BY 1, 2),
r AS (SELECT region, sum(sales) AS rr, sum(profit) AS rp FROM lines GROUP BY 1),
s AS (SELECT sub_category, sum(sales) AS sr FROM lines GROUP BY 1),
k AS (SELECT sum(profit) / sum(sales) AS cm FROM lines)
SELECT c.region, c.sub_category, round(rev, 2) AS revenue, round(pro, 2) AS profit, round(((rev) / nullif(rr, 0)) + sign((rev) / nullif(rr, 0)) * 1e-9, 4) AS pct_of_total_revenue,
  round(((pro) / nullif(rp, 0)) + sign((pro) / nullif(rp, 0)) * 1e-9, 4) AS pct_of_total_profit, round(sr, 2) AS revenue_all_regions, round((100.0 * (pro / nullif(rev, 0) - cm)) + sign(100.0 * (pro / nullif(rev, 0) - cm)) * 1e-9, 2) AS margin_vs_company_pp
FROM c JOIN r ON r.region IS NOT DISTINCT FROM c.region LEFT JOIN s ON s.sub_category = c.sub_category CROSS JOIN k
