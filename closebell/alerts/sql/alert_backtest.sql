-- uses: series
WITH alerts AS (
    SELECT *, unnest([1, 5, 20]) AS horizon,
           CASE WHEN close > prev_close THEN 'up' ELSE 'down' END AS direction
    FROM (SELECT *, unnest([5, 10, 20]) AS threshold_pct FROM series)
    WHERE abs(close - prev_close) * 100 >= prev_close * threshold_pct
)
SELECT a.se, threshold_pct, direction, horizon,
       count(*) AS alerts,
       count(l.close) AS outcomes,
       count(*) FILTER (sign(l.close - a.close) = sign(a.close - a.prev_close)) AS continued,
       1 + avg(l.close::DOUBLE / a.close::DOUBLE - 1) AS mean_growth
FROM alerts a
LEFT JOIN series l ON l.se = a.se AND l.symbol = a.symbol AND l.quote_no = a.quote_no + horizon
GROUP BY ALL
