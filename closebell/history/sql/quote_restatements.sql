WITH loads AS (
    SELECT *, (open, high, low, close, volume) AS five,
           lag(five) OVER (PARTITION BY se, symbol, eod_date ORDER BY load_date) AS prev_five,
           prev_five IS NOT NULL AND prev_five IS DISTINCT FROM five AS restated
    FROM (SELECT DISTINCT * FROM eod_quotes WHERE load_date >= eod_date + INTERVAL 16 HOUR)
)
SELECT se, symbol, eod_date,
       count(*) FILTER (restated) AS restatements,
       first(close ORDER BY load_date) AS first_close,
       last(close ORDER BY load_date) AS last_close,
       max(load_date) FILTER (restated) AS last_restated,
       first(five ORDER BY load_date) IS NOT DISTINCT FROM last(five ORDER BY load_date)
           AS taken_back
FROM loads
GROUP BY se, symbol, eod_date
HAVING restatements > 0
