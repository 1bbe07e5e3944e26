, p AS (SELECT product_id, sum(profit) AS pro, sum(sales) AS rev FROM lines GROUP BY product_id)
SELECT count(*) FILTER (WHERE pro < 0) AS loss_making_products, count(*) AS total_products,
  round((100.0 * (count(*) FILTER (WHERE pro < 0)) / nullif(count(*), 0)) + sign(100.0 * (count(*) FILTER (WHERE pro < 0)) / nullif(count(*), 0)) * 1e-9, 1) AS pct_loss_making,
  round(sum(pro) FILTER (WHERE pro < 0), 2) AS total_loss, round(sum(rev) FILTER (WHERE pro < 0), 2) AS revenue_at_a_loss
FROM p
