SELECT coalesce(trim(region, ' '), '') AS raw_region, count(*) AS target_rows FROM raw_targets
WHERE coalesce(trim(region, ' '), '') NOT IN (SELECT raw_region FROM region_crosswalk) GROUP BY 1
