, c AS (SELECT customer_id, sum(sales) AS rev FROM lines GROUP BY customer_id),
r AS (SELECT sum(rev) OVER (ORDER BY rev DESC NULLS LAST, customer_id ROWS UNBOUNDED PRECEDING) AS cum,
        row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS k FROM c),
s AS (SELECT count(*) AS n, sum(rev) AS total FROM c),
t AS (SELECT unnest([0.01, 0.10, 0.20, 0.50]::DECIMAL(4,2)[]) AS top_share),
b AS (SELECT top_share, CAST(floor(top_share * n) AS BIGINT) AS k, total FROM t CROSS JOIN s)
SELECT b.top_share, b.k AS customers_in_bucket, CASE WHEN b.k > 0 THEN round((100.0 * (r.cum) / nullif(b.total, 0)) + sign(100.0 * (r.cum) / nullif(b.total, 0)) * 1e-9, 1) END AS pct_of_revenue
FROM b LEFT JOIN r ON r.k = b.k
