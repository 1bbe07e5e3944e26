, d AS (SELECT p_order_date AS od, p_ship_date AS sd FROM (
    SELECT 
      CASE WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(order_date, ' '), '%m/%d/%Y') AS DATE)
           WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(order_date, ' '), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trim(order_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(order_date, ' '), '%d-%m-%Y') AS DATE) END AS p_order_date,
      CASE WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%m/%d/%Y') AS DATE)
           WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(ship_date, ' '), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trim(ship_date, ' '), '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(trim(ship_date, ' '), '%d-%m-%Y') AS DATE) END AS p_ship_date
    FROM raw_order_lines) WHERE p_order_date IS NOT NULL AND p_ship_date IS NOT NULL)
SELECT CAST(od - sd AS INTEGER) AS days_early, count(*) AS violating_rows FROM d WHERE od - sd > 0 GROUP BY 1
