-- uses: quote_log
WITH checks AS (
    SELECT file_extraction_id, seq_no,
           NOT regexp_full_match(file_extraction_id, '(?s)[0-9]{8}-00:00:00.+')
               OR try_strptime(file_extraction_id[:8], '%Y%m%d') IS NULL AS bad_id,
           day IS NULL AS no_date,
           strftime(day, '%Y%m%d') <> file_extraction_id[:8] AS date_mismatch,
           se NOT IN (SELECT se FROM exchanges) AS unknown_exchange,
           coalesce(flag, '') NOT IN ('Y', 'N') AS bad_flag,
           flag = 'Y' AND file_processed_date IS NULL AS done_without_time,
           count(day) OVER (PARTITION BY se, day) > 1 AS shared_day
    FROM quote_log
)
SELECT file_extraction_id, fault, seq_no
FROM checks
UNPIVOT (found FOR fault IN (
    bad_id, no_date, date_mismatch, unknown_exchange, bad_flag, done_without_time, shared_day
))
WHERE found
