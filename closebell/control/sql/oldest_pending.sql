-- uses: quote_log
SELECT 'all' AS scope, '' AS se, min(file_extraction_id) AS file_extraction_id,
       strftime(min(day), '%Y%m%d') AS quote_date, count(*) AS pending_rows
FROM quote_log
WHERE flag = 'N'
HAVING count(day) > 0
UNION ALL
SELECT 'exchange', se, file_extraction_id, strftime(day, '%Y%m%d'), count(*) OVER (PARTITION BY se)
FROM quote_log
WHERE flag = 'N'
QUALIFY day IS NOT NULL
    AND row_number() OVER (PARTITION BY se ORDER BY day IS NULL, file_extraction_id) = 1
