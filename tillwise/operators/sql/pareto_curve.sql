, p AS (SELECT product_id, sum(sales) AS rev FROM lines GROUP BY product_id),
r AS (SELECT row_number() OVER (ORDER BY rev DESC NULLS LAST, product_id) AS k,
        sum(rev) OVER (ORDER BY rev DESC NULLS LAST, product_id ROWS UNBOUNDED PRECEDING) AS cum, sum(rev) OVER () AS total FROM p)
SELECT k AS product_rank, round((100.0 * (cum) / nullif(total, 0)) + sign(100.0 * (cum) / nullif(total, 0)) * 1e-9, 1) AS cumulative_pct_of_revenue FROM r WHERE k = 1 OR k % 100 = 0
