SELECT trim(t.region, ' ') AS raw_spelling, c.region AS mapped_to, count(*) AS target_rows
FROM raw_targets t LEFT JOIN region_crosswalk c ON c.raw_region = trim(t.region, ' ') GROUP BY 1, 2
