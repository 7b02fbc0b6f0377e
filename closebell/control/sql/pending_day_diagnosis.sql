-- uses: quote_log, verdicts, valid_responses, trading_days
WITH answers AS (
    SELECT se, eod_date AS day, count(*) AS landed, arg_max(status, fetch_ms) AS last_status
    FROM verdicts
    GROUP BY ALL
)
SELECT file_extraction_id, l.se, l.day AS eod_date,
       CASE WHEN l.day IS NULL THEN 'no_date'
            WHEN l.se NOT IN (SELECT se FROM exchanges) THEN 'unlisted_exchange'
            WHEN NOT is_unapplied THEN 'already_loaded'
            WHEN is_unapplied THEN 'loadable'
            WHEN l.day NOT IN (SELECT day FROM trading_days) THEN 'closed_day'
            WHEN landed IS NULL THEN 'never_fetched'
            ELSE 'no_valid_response' END AS reason,
       coalesce(landed, 0) AS responses,
       last_status
FROM quote_log l
LEFT JOIN answers a ON a.se = l.se AND a.day = l.day
LEFT JOIN valid_responses v ON v.se = l.se AND v.eod_date = l.day AND is_newest
WHERE flag = 'N'
