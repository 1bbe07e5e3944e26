, b AS (SELECT *, CAST(floor(discount * 20) / 20 AS DECIMAL(4,2)) AS discount_band, coalesce(sales, 0) AS s, coalesce(profit, 0) AS p FROM lines WHERE year IN (2023, 2024)),
g AS (
  SELECT 5 - (grouping(sub_category) + grouping(region) + grouping(discount_band) + grouping(is_returned)) AS step, count(*) FILTER (year = 2024) AS n1,
    coalesce(sum(s) FILTER (year = 2023), 0) AS r0, coalesce(sum(p) FILTER (year = 2023), 0) AS p0, coalesce(sum(s) FILTER (year = 2024), 0) AS r1, coalesce(sum(p) FILTER (year = 2024), 0) AS p1
  FROM b GROUP BY ROLLUP (sub_category, region, discount_band, is_returned)
),
k AS (SELECT step, sum(CASE WHEN r0 = 0 THEN p1 ELSE r1 * CAST(p0 AS DOUBLE) / r0 END) FILTER (n1 > 0) AS k FROM g GROUP BY step),
ends AS (SELECT CAST(sum(p) FILTER (year = 2023) AS DOUBLE) AS p0, CAST(sum(p) FILTER (year = 2024) AS DOUBLE) AS p1 FROM b),
marks AS (SELECT 0 AS i, p0 AS k FROM ends UNION ALL SELECT step, k FROM k UNION ALL SELECT 6, p1 FROM ends)
SELECT a.i + 1 AS step_no, ['revenue growth', 'product mix', 'regional mix', 'discounting', 'returns', 'margin within groups'][a.i] AS step, a.k - z.k AS amount, a.k AS running_total
FROM marks a JOIN marks z ON z.i = a.i - 1
UNION ALL SELECT 1, 'base profit', p0, p0 FROM ends UNION ALL SELECT 8, 'current profit', p1, p1 FROM ends
