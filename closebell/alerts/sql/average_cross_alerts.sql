-- uses: series
WITH sums AS (
    SELECT se, symbol, eod_date, quote_no,
           sum(close) OVER (listing ROWS 19 PRECEDING) AS sum_20,
           sum(close) OVER (listing ROWS 49 PRECEDING) AS sum_50,
           sum_20 * 50 > sum_50 * 20 AS is_high
    FROM series
    WINDOW listing AS (PARTITION BY se, symbol ORDER BY eod_date)
)
SELECT se, symbol, eod_date, CASE WHEN is_high THEN 'up' ELSE 'down' END AS direction,
       sum_20::DOUBLE / 20 AS avg_20, sum_50::DOUBLE / 50 AS avg_50
FROM sums
QUALIFY quote_no > 50 AND is_high <> lag(is_high) OVER (PARTITION BY se, symbol ORDER BY eod_date)
