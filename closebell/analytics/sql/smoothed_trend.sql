-- uses: series
WITH RECURSIVE walk AS (
    SELECT se, symbol, eod_date, quote_no, close::DOUBLE AS ema_12, close::DOUBLE AS ema_26,
           0::DOUBLE AS gains, 0::DOUBLE AS losses
    FROM series
    WHERE quote_no = 1
    UNION ALL
    SELECT s.se, s.symbol, s.eod_date, s.quote_no,
           ema_12 + 2 / 13 * (close - ema_12),
           ema_26 + 2 / 27 * (close - ema_26),
           (gains * CASE WHEN s.quote_no <= 15 THEN 14 ELSE 13 END
               + greatest(close - prev_close, 0)) / 14,
           (losses * CASE WHEN s.quote_no <= 15 THEN 14 ELSE 13 END
               + greatest(prev_close - close, 0)) / 14
    FROM walk w
    JOIN series s ON s.se = w.se AND s.symbol = w.symbol AND s.quote_no = w.quote_no + 1
)
SELECT se, symbol, eod_date, ema_12, ema_26,
       CASE WHEN quote_no >= 15 AND gains + losses > 0 THEN 100 * gains / (gains + losses) END
           AS rsi_14
FROM walk
