SELECT reject_reason, count(*) AS rejected_rows, round((100.0 * (count(*)) / nullif((SELECT count(*) FROM staged), 0)) + sign(100.0 * (count(*)) / nullif((SELECT count(*) FROM staged), 0)) * 1e-9, 4) AS pct_of_staged
FROM classified WHERE reject_reason IS NOT NULL GROUP BY reject_reason
