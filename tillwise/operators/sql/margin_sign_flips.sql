, g AS (SELECT sub_category, CAST(floor(discount * 20 + 0.5) / 20 AS DECIMAL(4,2)) AS band, count(*) AS n, sum(profit) / nullif(sum(sales), 0) AS m
  FROM lines GROUP BY 1, 2 HAVING count(*) >= 200),
w AS (SELECT *, lag(band) OVER (PARTITION BY sub_category ORDER BY band NULLS LAST) AS pb, lag(m) OVER (PARTITION BY sub_category ORDER BY band NULLS LAST) AS pm FROM g)
SELECT sub_category, pb AS last_profitable_discount, band AS first_lossmaking_discount, round((100.0 * pm) + sign(100.0 * pm) * 1e-9, 2) AS margin_at_last_profitable_pct,
  round((100.0 * m) + sign(100.0 * m) * 1e-9, 2) AS margin_at_first_lossmaking_pct, n AS lines_in_lossmaking_band FROM w WHERE m < 0 AND pm >= 0
