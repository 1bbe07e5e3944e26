, c AS (SELECT customer_id, CAST(DATE '2024-12-31' - max(order_date) AS INTEGER) AS recency_days, count(DISTINCT order_id) AS frequency,
    sum(sales) AS monetary, sum(profit) AS profit FROM lines GROUP BY customer_id),
s AS (SELECT *, ntile(5) OVER (ORDER BY recency_days, customer_id) AS r, ntile(5) OVER (ORDER BY frequency DESC, customer_id) AS f,
    ntile(5) OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS m FROM c),
seg AS (SELECT * FROM s WHERE NOT (r <= 2) AND r >= 4 AND m <= 2)
SELECT count(*) AS at_risk_customers, round(sum(monetary), 2) AS lifetime_revenue_at_risk, round(sum(profit), 2) AS lifetime_profit_at_risk,
  CAST(round(avg(recency_days)) AS BIGINT) AS avg_days_quiet FROM seg
