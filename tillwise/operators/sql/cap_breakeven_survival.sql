, y AS (SELECT * FROM lines WHERE year = 2024),
o AS (SELECT order_id, max(discount) AS md, sum(profit) AS op, sum(CASE WHEN discount > 0.30 THEN gross_list_value * (1 - 0.30) - sales END) AS og FROM y GROUP BY 1),
gp AS (SELECT coalesce(sum(og), 0) AS g, coalesce(sum(op) FILTER (WHERE md > 0.30), 0) AS p, coalesce(sum(op), 0) AS actual FROM o)
SELECT round(g, 2) AS gain_if_all_survive, round(p, 2) AS profit_at_stake, round((100.0 * (p) / nullif(g + p, 0)) + sign(100.0 * (p) / nullif(g + p, 0)) * 1e-9, 1) AS breakeven_survival_rate_pct FROM gp
