, a AS (SELECT count(*) AS n, sum(sales) AS s, sum(profit) AS p, sum(quantity) AS q, count(DISTINCT order_id) AS o,
    count(DISTINCT customer_id) AS c FROM lines)
SELECT 'rows' AS metric, CAST(n AS DECIMAL(38,4)) AS value FROM a
UNION ALL SELECT 'sum_sales', CAST(s AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 'sum_profit', CAST(p AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 'sum_quantity', CAST(q AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 'distinct_orders', CAST(o AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 'distinct_customers', CAST(c AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 'returned_orders', CAST((SELECT count(*) FROM fact_return) AS DECIMAL(38,4)) FROM a
UNION ALL SELECT 'overall_margin_pct', CAST(round(100.0 * p / nullif(s, 0) + sign(100.0 * p / nullif(s, 0)) * 1e-9, 2) AS DECIMAL(38,4)) FROM a
