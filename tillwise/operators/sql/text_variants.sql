, v AS (
  SELECT DISTINCT 'raw_order_lines.category' AS source_column, category AS v FROM raw_order_lines WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'raw_order_lines.region', region FROM raw_order_lines WHERE region IS NOT NULL
  UNION SELECT DISTINCT 'raw_targets.region', region FROM raw_targets WHERE region IS NOT NULL)
SELECT source_column, lower(trim(v, ' ')) AS normalised_value, count(*) AS raw_variations,
  string_agg('''' || replace(v, '''', '''''') || '''', ', ' ORDER BY '''' || replace(v, '''', '''''') || '''') AS raw_values
FROM v GROUP BY 1, 2 HAVING count(*) > 1
