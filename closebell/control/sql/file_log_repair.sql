-- uses: quote_log
WITH quoted AS (
    SELECT se, eod_date AS new_day, max(load_date) AS last_load
    FROM eod_quotes SEMI JOIN exchanges USING (se)
    GROUP BY ALL
),
dated AS (
    SELECT *,
           coalesce(CASE WHEN regexp_matches(file_extraction_id, '^[0-9]{8}')
                          AND file_extraction_id NOT LIKE '0000%'
                         THEN try_strptime(file_extraction_id[:8], '%Y%m%d')::DATE END, day) AS new_day
    FROM quote_log SEMI JOIN exchanges USING (se)
),
judged AS (
    SELECT *,
           new_day IS DISTINCT FROM day AS redated,
           new_day IS NOT NULL
               AND CASE flag WHEN 'N' THEN false WHEN 'Y' THEN last_load IS NULL ELSE true END AS rearmed
    FROM dated LEFT JOIN quoted USING (se, new_day)
)
SELECT file_extraction_id, se, new_day AS file_extraction_date,
       CASE WHEN rearmed THEN 'N' ELSE flag END AS file_processed_flag,
       file_processed_date, redated, rearmed, false AS inserted
FROM judged
WHERE redated OR rearmed
UNION ALL
SELECT strftime(new_day, '%Y%m%d') || '-00:00:00' || se, se, new_day, 'Y', last_load, false, false, true
FROM quoted ANTI JOIN dated USING (se, new_day)
