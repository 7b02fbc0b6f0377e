-- uses: series
SELECT db_extraction_id, se, symbol, eod_date, close, prev_close
FROM series
JOIN src_db_log ON db_extraction_id = strftime(eod_date, '%Y%m%d') || 'STOCKALERT'
WHERE data_package_id = 'DP003' AND db_processed_flag = 'N'
  AND abs(close - prev_close) * 10 >= prev_close
