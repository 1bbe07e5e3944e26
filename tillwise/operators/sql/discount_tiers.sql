, t AS (SELECT CASE WHEN discount >= 0.50 THEN 'e 50%+' WHEN discount >= 0.40 THEN 'd 40-49%'
    WHEN discount >= 0.30 THEN 'c 30-39%' WHEN discount >= 0.20 THEN 'b 20-29%' ELSE 'a under 20%' END AS band, sales, profit FROM lines)
SELECT band, count(*) AS lines, round(sum(sales), 2) AS revenue, round(sum(profit), 2) AS profit, round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct
FROM t GROUP BY band
