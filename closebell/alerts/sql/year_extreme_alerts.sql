-- uses: series
WITH records AS (
    SELECT se, symbol, eod_date, close,
           CASE WHEN close > max(close) OVER past THEN 'high'
                WHEN close < min(close) OVER past THEN 'low' END AS kind,
           CASE kind WHEN 'high' THEN max(close) OVER past ELSE min(close) OVER past END
               AS prev_extreme
    FROM series
    WINDOW past AS (PARTITION BY se, symbol ORDER BY eod_date
                    RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER past >= 200 AND kind IS NOT NULL
)
SELECT r.se, r.symbol, r.eod_date, kind, r.close, prev_extreme, max(s.eod_date) AS prev_extreme_date
FROM records r
JOIN series s
  ON s.se = r.se AND s.symbol = r.symbol AND s.close = prev_extreme AND s.eod_date < r.eod_date
GROUP BY ALL
