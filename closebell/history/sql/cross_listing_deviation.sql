-- uses: series
WITH medians AS (
    SELECT symbol, eod_date, count(*) AS venues,
           list_sort(list(close))[(count(*) + 1) // 2] AS median_close
    FROM series
    GROUP BY symbol, eod_date
)
SELECT se, symbol, eod_date, close, median_close, venues,
       close::DOUBLE / median_close::DOUBLE - 1 AS deviation
FROM series JOIN medians USING (symbol, eod_date)
WHERE venues >= 2 AND abs(close - median_close) * 50 > median_close
