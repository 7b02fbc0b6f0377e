-- uses: current_quotes, trading_days
WITH checks AS (
    SELECT se, symbol, eod_date, load_date,
           open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
               AS missing_value,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS price_not_positive,
           volume < 0 AS negative_volume,
           high < low AS high_below_low,
           open > high OR close > high OR open < low OR close < low AS outside_range,
           eod_date NOT IN (SELECT day FROM trading_days) AS closed_day
    FROM current_quotes
)
SELECT se, symbol, eod_date, fault, load_date
FROM checks
UNPIVOT (found FOR fault IN (
    missing_value, price_not_positive, negative_volume, high_below_low, outside_range, closed_day
))
WHERE found
