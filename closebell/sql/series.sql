-- The current quotes with a positive close, each with the one before it.
-- uses: current_quotes
SELECT *,
       row_number() OVER listing AS quote_no,
       lag(close) OVER listing AS prev_close,
       lag(eod_date) OVER listing AS prev_date,
       close::DOUBLE / (lag(close) OVER listing)::DOUBLE - 1 AS daily_return
FROM current_quotes
WHERE close > 0
WINDOW listing AS (PARTITION BY se, symbol ORDER BY eod_date)
