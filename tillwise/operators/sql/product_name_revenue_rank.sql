, n AS (SELECT product_name, sum(sales) AS rev FROM lines GROUP BY 1)
SELECT product_name, round(rev, 2) AS revenue, dense_rank() OVER (ORDER BY rev DESC NULLS LAST) AS revenue_rank,
  round(((sum(rev) OVER (ORDER BY rev DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / nullif(sum(rev) OVER (), 0)) + sign((sum(rev) OVER (ORDER BY rev DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / nullif(sum(rev) OVER (), 0)) * 1e-9, 4) AS cumulative_revenue_pct
FROM n
