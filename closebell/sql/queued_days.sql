-- The days that a backfill adds to the log.
-- uses: look_back, quote_log
SELECT *
FROM look_back d
WHERE file_extraction_id NOT IN (SELECT file_extraction_id FROM quote_log)
  AND NOT EXISTS (SELECT 1 FROM quote_log l WHERE l.se = d.se AND l.day = d.day AND flag = 'Y')
