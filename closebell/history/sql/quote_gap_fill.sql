-- uses: series, trading_days
WITH days AS (
    SELECT se, symbol, day
    FROM (SELECT se, symbol, min(eod_date) AS born, max(eod_date) AS ended FROM series GROUP BY ALL)
    JOIN trading_days ON day BETWEEN born AND ended
)
SELECT d.se, d.symbol, day AS eod_date, close, s.eod_date AS source_date,
       s.eod_date < day AS is_filled
FROM days d
ASOF JOIN series s ON s.se = d.se AND s.symbol = d.symbol AND s.eod_date <= day
