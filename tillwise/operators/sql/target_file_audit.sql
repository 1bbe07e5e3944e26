SELECT count(*) AS raw_rows, count(DISTINCT trim(region, ' ')) AS raw_region_spellings,
  count(DISTINCT (trim(region, ' '), trim(year, ' '))) AS raw_region_years,
  count(*) - count(DISTINCT (trim(region, ' '), trim(year, ' '))) AS duplicate_rows,
  count(*) FILTER (WHERE coalesce(trim(units, ' '), '') <> '') AS rows_with_a_units_label,
  count(*) FILTER (WHERE coalesce(trim(owner, ' '), '') = '') AS rows_with_no_owner
FROM raw_targets
