, o AS (SELECT year, sub_category, order_id, max(discount) AS md, sum(profit) AS op,
    sum(CASE WHEN discount > 0.30 THEN gross_list_value * (1 - 0.30) - sales END) AS og FROM dated GROUP BY 1, 2, 3),
g AS (SELECT year, sub_category, coalesce(sum(og), 0) AS g, coalesce(sum(op) FILTER (WHERE md > 0.30), 0) AS p FROM o GROUP BY 1, 2)
SELECT year, sub_category, round(g, 2) AS recovery_upper, round(-p, 2) AS recovery_lower, round(g * 0.75 - p * 0.25, 2) AS recovery_at_survival,
  round(((p) / nullif(g + p, 0)) + sign((p) / nullif(g + p, 0)) * 1e-9, 4) AS breakeven_survival FROM g
