-- uses: todays_ids, quote_log
WITH matched AS (
    SELECT seq_no, TIMESTAMP '2024-01-17 17:00:00' AS clock
    FROM quote_log JOIN todays_ids USING (file_extraction_id)
)
SELECT * FROM src_file_log ANTI JOIN matched USING (seq_no)
UNION ALL BY NAME
SELECT l.* REPLACE (clock AS load_date, clock AS file_read_date, clock AS file_modification_date,
                    'Y' AS file_modified_flag, 'N' AS file_processed_flag)
FROM src_file_log l JOIN matched USING (seq_no)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(seq_no), 0) FROM src_file_log)
           + row_number() OVER (ORDER BY file_extraction_id) AS seq_no,
       file_extraction_id,
       day AS file_extraction_date, day AS file_creation_date,
       day::TIMESTAMP AS file_modification_date,
       TIMESTAMP '2024-01-17 17:00:00' AS load_date, load_date AS file_read_date,
       'DP001' AS data_package_id, 'EOD' AS system_id, 'refresh' AS record_source,
       'N' AS file_processed_flag, 'N' AS file_modified_flag
FROM todays_ids ANTI JOIN quote_log USING (file_extraction_id)
