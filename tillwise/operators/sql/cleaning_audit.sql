, v AS (
  SELECT 'staged_rows' AS check_name, (SELECT count(*) FROM staged) AS value
  UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)
  UNION ALL SELECT 'rejected_rows', (SELECT count(*) FROM classified WHERE reject_reason IS NOT NULL)
  UNION ALL SELECT 'difference', (SELECT count(*) FROM staged) - (SELECT count(*) FROM clean) - (SELECT count(*) FROM classified WHERE reject_reason IS NOT NULL)
  UNION ALL SELECT 'distinct_regions', (SELECT count(DISTINCT region) FROM clean)
  UNION ALL SELECT 'bad_postal_codes', (SELECT count(*) FROM clean WHERE length(postal_code) <> 5 AND postal_code <> 'UNKNOWN')
  UNION ALL SELECT 'ship_date_invalid_rows', (SELECT count(*) FROM clean WHERE ship_date_invalid)
  UNION ALL SELECT 'loss_making_rows', (SELECT count(*) FROM clean WHERE is_loss_making)
  UNION ALL SELECT 'returned_orders', (SELECT count(*) FROM returns_clean))
SELECT * FROM v
