, c AS (SELECT customer_id, count(DISTINCT order_id) AS o, sum(sales) AS rev, sum(profit) AS pro, max(order_date) AS last FROM lines GROUP BY 1),
d AS (SELECT customer_id, min(customer_name) AS nm, min(segment) AS segment FROM clean GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY rev DESC NULLS LAST, customer_id) AS rk, * FROM c)
SELECT CAST(rk AS INTEGER) AS rank_no, r.customer_id,
  array_to_string(list_transform(string_split(d.nm, ' '), lambda w: left(w, 1) || '.'), ' ') || ' (' || r.customer_id || ')' AS customer_name_masked,
  d.segment, o AS orders, round(rev, 2) AS revenue, round(pro, 2) AS profit, round((100.0 * (pro) / nullif(rev, 0)) + sign(100.0 * (pro) / nullif(rev, 0)) * 1e-9, 1) AS margin_pct, last AS last_order
FROM r JOIN d USING (customer_id) WHERE rk <= 20
