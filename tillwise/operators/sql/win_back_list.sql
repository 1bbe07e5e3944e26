, c AS (SELECT customer_id, CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days, count(DISTINCT order_id) AS frequency,
    sum(sales) AS monetary, sum(profit) AS profit, max(order_date) AS last_order FROM lines GROUP BY customer_id),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days, customer_id) AS r, ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f,
    ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS m FROM c),
seg AS (SELECT * FROM s WHERE r >= 3 AND r >= 4 AND m <= 2),
d AS (SELECT customer_id, min(customer_name) AS nm, min(segment) AS segment FROM clean GROUP BY 1),
k AS (SELECT row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS rk, * FROM seg)
SELECT CAST(rk AS INTEGER) AS rank_no, k.customer_id,
  array_to_string(list_transform(string_split(d.nm, ' '), lambda w: left(w, 1) || '.'), ' ') || ' (' || k.customer_id || ')' AS customer_name_masked,
  d.segment, frequency AS orders, round(monetary, 2) AS lifetime_revenue, round(profit, 2) AS lifetime_profit,
  recency_days AS days_since_last_order, last_order
FROM k JOIN d USING (customer_id) WHERE rk <= 20
