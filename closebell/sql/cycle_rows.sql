-- The log rows that are pending at some point of a cycle, and what it does with them.
-- uses: rearmed_log, queued_days, valid_responses
SELECT l.*,
       coalesce(is_newest, false) AS is_served,
       CASE WHEN is_unapplied THEN quote_count ELSE 0 END AS quotes_loaded,
       file_extraction_id IN (SELECT file_extraction_id FROM todays_ids) AS is_todays
FROM (SELECT se, day, file_extraction_id FROM rearmed_log WHERE flag = 'N'
      UNION ALL
      SELECT se, day, file_extraction_id FROM queued_days) l
LEFT JOIN valid_responses r ON r.se = l.se AND r.eod_date = l.day AND is_newest
