, g AS (SELECT sub_category, CAST(floor(discount * 20 + 0.5) / 20 AS DECIMAL(4,2)) AS band, sum(profit) AS pro, sum(sales) AS rev
  FROM lines GROUP BY 1, 2 HAVING count(*) >= 200)
SELECT sub_category, coalesce(max(band) FILTER (WHERE pro / nullif(rev, 0) >= 0), CAST(0.85 AS DECIMAL(4,2))) AS breakeven_cap
FROM g GROUP BY sub_category
