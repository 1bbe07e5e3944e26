, d AS (SELECT CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(order_date, ' '), '%d-%m-%Y') AS DATE) END AS od, CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE)
         WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%m-%Y') AS DATE) END AS sd FROM raw_order_lines)
SELECT count(*) AS rows_used, min(od) AS min_order_date, max(od) AS max_order_date, min(sd) AS min_ship_date, max(sd) AS max_ship_date
FROM d WHERE od IS NOT NULL AND sd IS NOT NULL
