-- Ratios are compared as whole numbers of 24 decimals, which is exact for prices below 100 million.
-- uses: series
WITH moves AS (
    SELECT *,
           CASE WHEN close > prev_close THEN 'gainer' ELSE 'loser' END AS side,
           (close * 10000)::HUGEINT * 1000000000000000000000000 // (prev_close * 10000)::HUGEINT
               AS ratio
    FROM series
    WHERE close <> prev_close
)
SELECT se, eod_date, side,
       row_number() OVER (PARTITION BY se, eod_date, side
                          ORDER BY CASE side WHEN 'gainer' THEN -ratio ELSE ratio END, symbol)::INT
           AS place,
       symbol, close, daily_return
FROM moves
QUALIFY place <= 5
