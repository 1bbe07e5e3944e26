, months AS (SELECT DISTINCT strftime(d, '%Y-%m') AS year_month
    FROM (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d)),
f AS (SELECT customer_id, strftime(min(order_date), '%Y-%m') AS ym FROM lines GROUP BY customer_id),
n AS (SELECT ym AS year_month, count(*) AS c FROM f GROUP BY ym),
a AS (SELECT year_month, count(DISTINCT customer_id) AS c FROM dated GROUP BY year_month)
SELECT m.year_month, coalesce(n.c, 0) AS new_customers, coalesce(a.c, 0) AS active_customers
FROM months m LEFT JOIN n USING (year_month) LEFT JOIN a USING (year_month)
