-- uses: quote_log
WITH ids AS (
    SELECT DISTINCT strftime(day, '%Y%m%d') || 'STOCKALERT' AS db_extraction_id
    FROM quote_log
    WHERE flag = 'N' AND day IS NOT NULL
)
SELECT * FROM src_db_log ANTI JOIN ids USING (db_extraction_id)
UNION ALL BY NAME
SELECT * REPLACE ('N' AS db_processed_flag, 'Y' AS db_read_flag, NULL AS db_processed_date)
FROM src_db_log SEMI JOIN ids USING (db_extraction_id)
UNION ALL BY NAME
SELECT (SELECT coalesce(max(seq_no), 0) FROM src_db_log)
           + row_number() OVER (ORDER BY db_extraction_id) AS seq_no,
       db_extraction_id,
       TIMESTAMP '2024-01-17 17:00:00' AS load_date,
       load_date AS db_extraction_date, load_date AS db_read_date,
       'refresh' AS record_source, 'STOCKALERT' AS system_id, '100' AS version_id,
       'DP003' AS data_package_id, 'Y' AS db_read_flag, 'N' AS db_processed_flag
FROM ids ANTI JOIN src_db_log USING (db_extraction_id)
