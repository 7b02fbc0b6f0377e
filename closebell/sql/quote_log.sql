-- The quote package's log rows with their exchange and day.
SELECT *,
       substr(file_extraction_id, 18) AS se,
       file_extraction_date AS day,
       file_processed_flag AS flag
FROM src_file_log
WHERE data_package_id = 'DP001'
