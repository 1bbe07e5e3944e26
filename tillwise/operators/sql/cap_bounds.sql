, caps AS (SELECT unnest([0.50, 0.40, 0.30, 0.25, 0.20, 0.15]::DECIMAL(4,2)[]) AS cap),
y AS (SELECT * FROM lines WHERE year = 2024),
actual AS (SELECT sum(profit) AS actual FROM y),
hit AS (SELECT DISTINCT c.cap, y.order_id FROM caps c JOIN y ON y.discount > c.cap),
g AS (SELECT c.cap, coalesce(sum(y.gross_list_value * (1 - c.cap) - y.sales), 0) AS g FROM caps c LEFT JOIN y ON y.discount > c.cap GROUP BY c.cap),
p AS (SELECT c.cap, coalesce(sum(y.profit), 0) AS p, coalesce(sum(y.sales), 0) AS s, count(DISTINCT h.order_id) AS o
      FROM caps c LEFT JOIN hit h ON h.cap = c.cap LEFT JOIN y ON y.order_id = h.order_id GROUP BY c.cap)
SELECT g.cap, round(a.actual, 2) AS actual_profit, round(g.g, 2) AS upper_bound_gain, round((100.0 * (g.g) / nullif(a.actual, 0)) + sign(100.0 * (g.g) / nullif(a.actual, 0)) * 1e-9, 1) AS upper_bound_gain_pct,
  round(-p.p, 2) AS lower_bound_gain, round((100.0 * (-p.p) / nullif(a.actual, 0)) + sign(100.0 * (-p.p) / nullif(a.actual, 0)) * 1e-9, 1) AS lower_bound_gain_pct, p.o AS orders_lost,
  round(p.s, 2) AS revenue_at_risk_if_all_lost
FROM g JOIN p USING (cap) CROSS JOIN actual a
