, p AS (SELECT product_id, sum(sales) AS rev FROM lines GROUP BY product_id),
r AS (SELECT rev, sum(rev) OVER (ORDER BY rev DESC NULLS LAST, product_id ROWS UNBOUNDED PRECEDING) AS cum,
        row_number() OVER (ORDER BY rev DESC NULLS LAST, product_id) AS k, sum(rev) OVER () AS total, count(*) OVER () AS n FROM p)
SELECT min(k) FILTER (WHERE cum >= 0.80 * total) AS products_to_reach_share, max(n) AS total_products,
  round((100.0 * (min(k) FILTER (WHERE cum >= 0.80 * total)) / nullif(max(n), 0)) + sign(100.0 * (min(k) FILTER (WHERE cum >= 0.80 * total)) / nullif(max(n), 0)) * 1e-9, 1) AS pct_of_catalogue
FROM r
