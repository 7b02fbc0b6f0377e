-- uses: series
SELECT se, symbol, eod_date, close, prev_close
FROM series
WHERE abs(close - prev_close) * 10 >= prev_close
