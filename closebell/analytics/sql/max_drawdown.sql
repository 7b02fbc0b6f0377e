-- Ratios are compared as whole numbers of 24 decimals, which is exact for prices below 100 million.
-- uses: series
WITH troughs AS (
    SELECT *
    FROM (SELECT *, max(close) OVER (PARTITION BY se, symbol ORDER BY eod_date) AS peak FROM series)
    WHERE close < peak
    QUALIFY row_number() OVER (
        PARTITION BY se, symbol
        ORDER BY (close * 10000)::HUGEINT * 1000000000000000000000000 // (peak * 10000)::HUGEINT,
                 eod_date) = 1
)
SELECT se, symbol, 1 - t.close::DOUBLE / peak::DOUBLE AS max_drawdown,
       min(s.eod_date) FILTER (s.close = peak) AS peak_date,
       peak AS peak_close, t.eod_date AS trough_date, t.close AS trough_close,
       min(s.eod_date) FILTER (s.close >= peak AND s.eod_date > t.eod_date) AS recovery_date
FROM troughs t JOIN series s USING (se, symbol)
GROUP BY se, symbol, peak, t.eod_date, t.close
