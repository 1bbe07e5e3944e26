, y AS (SELECT * FROM lines WHERE year = 2024),
o AS (SELECT order_id, max(discount) AS md, sum(profit) AS op, sum(CASE WHEN discount > 0.30 THEN gross_list_value * (1 - 0.30) - sales END) AS og FROM y GROUP BY 1),
gp AS (SELECT coalesce(sum(og), 0) AS g, coalesce(sum(op) FILTER (WHERE md > 0.30), 0) AS p, coalesce(sum(op), 0) AS actual FROM o),
s AS (SELECT unnest([1.00, 0.90, 0.75, 0.50, 0.25, 0.00]::DECIMAL(4,2)[]) AS survival_rate)
SELECT survival_rate, round(g * survival_rate - p * (1 - survival_rate), 2) AS net_profit_change,
  round((100.0 * (g * survival_rate - p * (1 - survival_rate)) / nullif(actual, 0)) + sign(100.0 * (g * survival_rate - p * (1 - survival_rate)) / nullif(actual, 0)) * 1e-9, 1) AS pct_of_profit
FROM s CROSS JOIN gp
