, y AS (SELECT year, sum(sales) AS rev, sum(profit) AS pro FROM dated GROUP BY year),
w AS (SELECT *, lag(rev) OVER (ORDER BY year) AS rev0, lag(pro) OVER (ORDER BY year) AS pro0 FROM y),
e AS (SELECT year, pro - pro0 AS chg, (rev - rev0) * (pro0 / rev0) AS vol, (pro / rev - pro0 / rev0) * rev AS rate FROM w WHERE rev0 IS NOT NULL)
SELECT year, round(chg, 2) AS profit_change, round((vol) + sign(vol) * 1e-9, 2) AS volume_effect, round((rate) + sign(rate) * 1e-9, 2) AS margin_rate_effect,
  round(abs(vol + rate - chg), 2) AS residual_must_be_zero FROM e
