-- uses: quote_log
SELECT e.se, file_extraction_id, strftime(day, '%Y%m%d') AS quote_date,
       row_number() OVER (PARTITION BY e.se ORDER BY file_extraction_id) AS work_no
FROM exchanges e
JOIN quote_log ON flag = 'N' AND contains(
    translate(file_extraction_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(e.se, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
