-- uses: quote_log, queued_days, valid_responses
WITH days AS (
    SELECT se, day
    FROM quote_log
    WHERE flag = 'N' AND day IS NOT NULL AND se IN (SELECT se FROM exchanges)
    UNION
    SELECT se, day FROM queued_days
)
SELECT d.se,
       day AS eod_date,
       r.fetch_ms IS NOT NULL AS done,
       greatest(r.fetch_ms, a.fetch_ms) AS applied_ms,
       CASE WHEN is_unapplied THEN quote_count ELSE 0 END AS rows_added
FROM days d
LEFT JOIN valid_responses r ON r.se = d.se AND r.eod_date = day AND is_newest
LEFT JOIN applied_fetches a ON a.se = d.se AND a.quote_date = strftime(day, '%Y%m%d')
