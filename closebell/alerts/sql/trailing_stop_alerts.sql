-- uses: series
WITH RECURSIVE walk AS (
    SELECT se, symbol, quote_no, eod_date, close, false AS stopped,
           close AS peak_close, eod_date AS peak_date,
           close AS next_close, eod_date AS next_date
    FROM series
    WHERE quote_no = 1
    UNION ALL
    SELECT s.se, s.symbol, s.quote_no, s.eod_date, s.close,
           s.close * 100 <= next_close * 85 AS falls,
           next_close, next_date,
           CASE WHEN falls OR s.close > next_close THEN s.close ELSE next_close END,
           CASE WHEN falls OR s.close > next_close THEN s.eod_date ELSE next_date END
    FROM walk w
    JOIN series s ON s.se = w.se AND s.symbol = w.symbol AND s.quote_no = w.quote_no + 1
)
SELECT se, symbol, eod_date,
       row_number() OVER (PARTITION BY se, symbol ORDER BY eod_date)::INT AS alert_no,
       close, peak_close, peak_date
FROM walk
WHERE stopped
