, g AS (SELECT category, sub_category, sum(sales) AS rev, count(DISTINCT order_id) AS o,
    count(DISTINCT order_id) FILTER (WHERE is_returned) AS ro, coalesce(sum(sales) FILTER (WHERE is_returned), 0) AS rr,
    sum(profit) FILTER (WHERE NOT is_returned) AS np FROM lines GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank,
    CAST(rank() OVER (ORDER BY ro / o DESC NULLS LAST) AS INTEGER) AS return_rate_rank FROM g)
SELECT category, sub_category, revenue_rank, return_rate_rank, round(rev, 2) AS revenue, round((100.0 * (ro) / nullif(o, 0)) + sign(100.0 * (ro) / nullif(o, 0)) * 1e-9, 2) AS return_rate_pct,
  round(rr, 2) AS revenue_on_returned_orders, round(np, 2) AS net_profit_after_returns, round((100.0 * (np) / nullif(rev - rr, 0)) + sign(100.0 * (np) / nullif(rev - rr, 0)) * 1e-9, 2) AS net_margin_pct,
  CASE WHEN revenue_rank <= 6 AND return_rate_rank <= 6 THEN 'TOP SELLER + HIGH RETURNS' ELSE '' END AS flag FROM r
