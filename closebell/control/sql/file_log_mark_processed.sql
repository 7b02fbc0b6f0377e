SELECT * EXCLUDE (closes) REPLACE (
           CASE WHEN closes THEN 'Y' ELSE file_processed_flag END AS file_processed_flag,
           CASE WHEN closes THEN TIMESTAMP '2024-01-17 17:00:00' ELSE file_processed_date END
               AS file_processed_date)
FROM (
    SELECT *,
           data_package_id = 'DP001' AND file_processed_flag = 'N'
           AND file_extraction_id IN (SELECT quote_date || '-00:00:00' || se FROM applied_fetches)
               AS closes
    FROM src_file_log
)
