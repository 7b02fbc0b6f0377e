-- The ids of the alert runs that a cycle serves.
-- uses: cycle_rows
SELECT strftime(day, '%Y%m%d') || 'STOCKALERT' AS db_extraction_id
FROM cycle_rows
WHERE is_served AND is_todays
UNION
SELECT db_extraction_id
FROM src_db_log
WHERE data_package_id = 'DP003' AND db_processed_flag = 'N'
  AND db_extraction_id
      = strftime(try_strptime(db_extraction_id[:8], '%Y%m%d'), '%Y%m%d') || 'STOCKALERT'
