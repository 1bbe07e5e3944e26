, p AS (SELECT product_id, min(product_name) AS nm, min(sub_category) AS sub_category, count(DISTINCT order_id) AS o,
    count(DISTINCT order_id) FILTER (WHERE is_returned) AS ret, sum(sales) AS rev FROM lines GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY ret / o DESC, product_id) AS rk, * FROM p WHERE o >= 200)
SELECT CAST(rk AS INTEGER) AS rank_no, product_id, left(nm, 45) AS product, sub_category, o AS orders, ret AS returned,
  round((100.0 * (ret) / nullif(o, 0)) + sign(100.0 * (ret) / nullif(o, 0)) * 1e-9, 2) AS return_rate_pct, round(rev, 2) AS revenue FROM r WHERE rk <= 15
