SELECT trim(order_id, ' ') AS order_id, count(*) AS return_rows FROM raw_returns
WHERE trim(order_id, ' ') <> '' AND trim(order_id, ' ') NOT IN (SELECT trim(order_id, ' ') FROM raw_order_lines WHERE order_id IS NOT NULL)
GROUP BY 1
