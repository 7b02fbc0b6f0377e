-- uses: series
WITH runs AS (
    SELECT *,
           quote_no - row_number() OVER (PARTITION BY se, symbol, close ORDER BY eod_date) AS run,
           count(*) OVER (PARTITION BY se, symbol) AS series_length
    FROM series
)
SELECT se, symbol, min(eod_date) AS first_date, max(eod_date) AS last_date, close,
       count(*) AS quotes, count(*) FILTER (volume > 0) AS traded_days,
       max(quote_no) = max(series_length) AS ongoing
FROM runs
GROUP BY se, symbol, close, run
HAVING quotes >= 5
