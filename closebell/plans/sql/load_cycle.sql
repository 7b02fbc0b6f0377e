-- uses: rearmed_log, queued_days, valid_quotes, current_quotes
WITH days AS (
    SELECT se, day AS eod_date FROM rearmed_log WHERE flag = 'N'
    UNION
    SELECT se, day FROM queued_days
),
loaded AS (
    SELECT se, symbol, eod_date, open, high, low, close, volume
    FROM valid_quotes JOIN days USING (se, eod_date)
    WHERE is_newest AND is_unapplied
)
SELECT *, true AS loaded_now FROM loaded
UNION ALL
SELECT * EXCLUDE (load_date), false
FROM current_quotes ANTI JOIN loaded USING (se, symbol, eod_date)
