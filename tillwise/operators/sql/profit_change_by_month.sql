, c AS (SELECT month(order_date) AS m, sum(sales) FILTER (WHERE year(order_date) = 2023) AS r0, sum(sales) FILTER (WHERE year(order_date) = 2024) AS r1,
        sum(profit) FILTER (WHERE year(order_date) = 2023) AS p0, sum(profit) FILTER (WHERE year(order_date) = 2024) AS p1
      FROM dated WHERE year(order_date) IN (2023, 2024) GROUP BY 1)
SELECT CAST(m AS INTEGER) AS month_no, strftime(make_date(2000, m, 1), '%b') AS month_name, round(r1 - r0, 2) AS revenue_change, round(p1 - p0, 2) AS profit_change,
  round((100.0 * p1 / nullif(r1, 0) - 100.0 * p0 / nullif(r0, 0)) + sign(100.0 * p1 / nullif(r1, 0) - 100.0 * p0 / nullif(r0, 0)) * 1e-9, 2) AS margin_change_pp
FROM c
