SELECT * EXCLUDE (closes) REPLACE (
           CASE WHEN closes THEN 'Y' ELSE db_processed_flag END AS db_processed_flag,
           CASE WHEN closes THEN TIMESTAMP '2024-01-17 18:00:00' ELSE db_processed_date END
               AS db_processed_date)
FROM (
    SELECT *,
           db_extraction_id IN (
               SELECT strftime(eod_date, '%Y%m%d') || 'STOCKALERT'
               FROM eod_quotes q
               WHERE q.load_date >= TIMESTAMP '2024-01-10 00:00:00'
           ) AS closes
    FROM src_db_log
)
