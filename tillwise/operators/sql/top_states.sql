SELECT CAST(row_number() OVER (ORDER BY sum(sales) DESC, state, region) AS INTEGER) AS rank_no, state, region,
  round(sum(sales), 2) AS revenue, round(sum(profit), 2) AS profit, round((100.0 * (sum(profit)) / nullif(sum(sales), 0)) + sign(100.0 * (sum(profit)) / nullif(sum(sales), 0)) * 1e-9, 2) AS margin_pct
FROM lines GROUP BY state, region ORDER BY rank_no LIMIT 10
