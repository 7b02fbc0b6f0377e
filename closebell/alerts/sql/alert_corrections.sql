-- uses: series
WITH first_loads AS (
    SELECT *
    FROM eod_quotes
    QUALIFY row_number() OVER (PARTITION BY se, symbol, eod_date ORDER BY load_date) = 1
),
old_alerts AS (
    SELECT se, symbol, eod_date, close AS old_close,
           lag(close) OVER (PARTITION BY se, symbol ORDER BY eod_date) AS old_prev_close
    FROM first_loads
    WHERE close > 0
    QUALIFY abs(close - old_prev_close) * 10 >= old_prev_close
),
new_alerts AS (
    SELECT se, symbol, eod_date, close AS new_close, prev_close AS new_prev_close
    FROM series
    WHERE abs(close - prev_close) * 10 >= prev_close
)
SELECT se, symbol, eod_date,
       CASE WHEN new_close IS NULL THEN 'withdrawn'
            WHEN old_close IS NULL THEN 'added'
            ELSE 'amended' END AS action,
       old_close, old_prev_close, new_close, new_prev_close
FROM old_alerts FULL JOIN new_alerts USING (se, symbol, eod_date)
WHERE (old_close, old_prev_close) IS DISTINCT FROM (new_close, new_prev_close)
