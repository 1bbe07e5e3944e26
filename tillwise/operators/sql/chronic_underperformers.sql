, cm AS (SELECT year_month, sum(profit) / nullif(sum(sales), 0) AS cm FROM dated GROUP BY 1),
sm AS (SELECT category, sub_category, year_month, sum(profit) / nullif(sum(sales), 0) AS sm FROM dated GROUP BY 1, 2, 3),
g AS (SELECT category, sub_category, count(*) AS obs, count(*) FILTER (WHERE sm < cm) AS below, count(*) FILTER (WHERE sm < 0) AS neg, avg(sm) AS am
      FROM sm JOIN cm USING (year_month) GROUP BY 1, 2)
SELECT category, sub_category, obs AS months_observed, below AS months_below_company, round((100.0 * (below) / nullif(obs, 0)) + sign(100.0 * (below) / nullif(obs, 0)) * 1e-9, 0) AS pct_months_below,
  neg AS months_negative, round((100.0 * am) + sign(100.0 * am) * 1e-9, 2) AS avg_monthly_margin_pct, CASE WHEN below >= 0.75 * obs THEN 'CHRONIC' ELSE '' END AS verdict FROM g
