-- Each logged exchange-day, with the flags that its rows carry.
-- uses: quote_log
SELECT se, day, count(*) FILTER (flag = 'Y') > 0 AS is_done,
       count(*) FILTER (flag = 'N') > 0 AS is_pending
FROM quote_log
WHERE day IS NOT NULL
GROUP BY se, day
