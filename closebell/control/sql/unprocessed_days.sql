-- uses: look_back, quote_log
WITH done AS (
    SELECT e.se, day
    FROM exchanges e
    JOIN quote_log ON flag = 'Y' AND contains(
        translate(file_extraction_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        translate(e.se, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
)
SELECT se, day AS extraction_date
FROM look_back d
WHERE day NOT IN (SELECT day FROM done WHERE done.se = d.se)
