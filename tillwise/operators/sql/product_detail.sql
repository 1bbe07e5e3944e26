, rows_of AS (
  SELECT product_name, 'total' AS section, NULL AS label, * EXCLUDE (product_name) FROM lines
  UNION ALL SELECT product_name, 'month', year_month, * EXCLUDE (product_name) FROM dated
  UNION ALL SELECT product_name, 'discount_band', CAST(CAST(floor(discount * 20) / 20 AS DECIMAL(4,2)) AS VARCHAR), * EXCLUDE (product_name) FROM lines
),
cells AS (
  SELECT product_name, section, label, coalesce(sum(sales), 0) AS rev, sum(profit) AS pro, count(DISTINCT order_id) AS orders,
    count(DISTINCT order_id) FILTER (is_returned) AS returned, count(DISTINCT order_date) AS days
  FROM rows_of GROUP BY ALL
),
ranked AS (
  SELECT *, dense_rank() OVER w AS revenue_rank, sum(rev) OVER (w RANGE UNBOUNDED PRECEDING) AS held, sum(rev) OVER (PARTITION BY section, label) AS whole
  FROM cells WINDOW w AS (PARTITION BY section, label ORDER BY rev DESC)
),
trends AS (
  SELECT a.product_name, a.label, sum(b.rev) FILTER (left(b.label, 4) = left(a.label, 4)) AS ytd, sum(b.rev) AS m12,
    sum(b.rev) FILTER (b.m > a.m - 3) AS m3, sum(b.days) FILTER (b.m > a.m - 3) AS d3
  FROM (SELECT *, CAST(left(label, 4) AS INT) * 12 + CAST(right(label, 2) AS INT) AS m FROM cells WHERE section = 'month') a
  JOIN (SELECT *, CAST(left(label, 4) AS INT) * 12 + CAST(right(label, 2) AS INT) AS m FROM cells WHERE section = 'month') b
    ON a.product_name IS NOT DISTINCT FROM b.product_name AND b.m BETWEEN a.m - 11 AND a.m
  GROUP BY ALL
)
SELECT r.product_name, r.section, r.label, round(rev, 2) AS revenue, round(pro / nullif(rev, 0) + sign(pro / nullif(rev, 0)) * 1e-9, 4) AS margin, orders,
  round(returned / orders + 1e-9, 4) AS return_rate, revenue_rank, round(held / nullif(whole, 0) + 1e-9, 4) AS cumulative_revenue_pct,
  round(ytd, 2) AS revenue_ytd, round(m12, 2) AS revenue_rolling_12m, round(m3 / d3 + 1e-9, 2) AS revenue_3m_daily_avg
FROM ranked r LEFT JOIN trends t ON r.section = 'month' AND r.label = t.label AND r.product_name IS NOT DISTINCT FROM t.product_name
