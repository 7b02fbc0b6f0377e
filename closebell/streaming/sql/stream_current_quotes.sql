-- uses: current_quotes
SELECT *
FROM current_quotes
JOIN (SELECT se, symbol, eod_date, min(load_date) AS first_load_date FROM eod_quotes GROUP BY ALL)
     USING (se, symbol, eod_date)
