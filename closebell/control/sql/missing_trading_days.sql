-- uses: look_back, quote_log
SELECT se, day AS extraction_date, file_extraction_id
FROM look_back d
WHERE NOT EXISTS (
    SELECT 1
    FROM quote_log l
    WHERE l.day = d.day
      AND (l.file_extraction_id = d.file_extraction_id OR (flag = 'Y' AND l.se = d.se))
)
