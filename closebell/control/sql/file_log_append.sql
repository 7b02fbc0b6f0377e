-- uses: queued_days
SELECT * FROM src_file_log
UNION ALL BY NAME
SELECT (SELECT coalesce(max(seq_no), 0) FROM src_file_log)
           + row_number() OVER (ORDER BY file_extraction_id) AS seq_no,
       file_extraction_id,
       day AS file_extraction_date, day AS file_creation_date,
       day::TIMESTAMP AS file_modification_date,
       TIMESTAMP '2024-01-17 17:00:00' AS load_date, load_date AS file_read_date,
       'DP001' AS data_package_id, 'EOD' AS system_id, 'backfill' AS record_source,
       'N' AS file_processed_flag, 'N' AS file_modified_flag
FROM queued_days
