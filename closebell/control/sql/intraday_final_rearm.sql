-- uses: quote_log
SELECT file_extraction_id, se, file_extraction_date, last_quote_load,
       TIMESTAMP '2024-01-17 17:00:00' AS load_date,
       'Y' AS file_modified_flag, 'N' AS file_processed_flag, file_processed_date
FROM quote_log
JOIN (SELECT se, eod_date AS day, max(load_date) AS last_quote_load FROM eod_quotes GROUP BY ALL)
     USING (se, day)
WHERE flag = 'Y' AND day < DATE '2024-01-17' AND last_quote_load < day + INTERVAL 16 HOUR
