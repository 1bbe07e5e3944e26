
SELECT 'raw_returns.return_status' AS source_column, return_status AS value, count(*) AS occurrences FROM raw_returns GROUP BY return_status
UNION ALL SELECT 'raw_order_lines.ship_mode' AS source_column, ship_mode AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY ship_mode
UNION ALL SELECT 'raw_order_lines.segment' AS source_column, segment AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY segment
UNION ALL SELECT 'raw_order_lines.country_region' AS source_column, country_region AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY country_region
UNION ALL SELECT 'raw_order_lines.region' AS source_column, region AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY region
UNION ALL SELECT 'raw_order_lines.category' AS source_column, category AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY category
UNION ALL SELECT 'raw_order_lines.sub_category' AS source_column, sub_category AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY sub_category
UNION ALL SELECT 'raw_order_lines.quantity' AS source_column, quantity AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY quantity
UNION ALL SELECT 'raw_order_lines.discount' AS source_column, discount AS value, count(*) AS occurrences FROM raw_order_lines GROUP BY discount
UNION ALL SELECT 'raw_targets.region' AS source_column, region AS value, count(*) AS occurrences FROM raw_targets GROUP BY region
UNION ALL SELECT 'raw_targets.year' AS source_column, year AS value, count(*) AS occurrences FROM raw_targets GROUP BY year
UNION ALL SELECT 'raw_targets.units' AS source_column, units AS value, count(*) AS occurrences FROM raw_targets GROUP BY units
UNION ALL SELECT 'raw_targets.owner' AS source_column, owner AS value, count(*) AS occurrences FROM raw_targets GROUP BY owner
