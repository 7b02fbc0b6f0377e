WITH lives AS (
    SELECT se, symbol, min(eod_date) AS first_date, max(eod_date) AS last_date,
           count(DISTINCT eod_date) AS quoted_days
    FROM eod_quotes
    GROUP BY ALL
)
SELECT se, symbol, first_date, last_date, quoted_days,
       count(*) FILTER (eod_date BETWEEN first_date AND last_date) - quoted_days AS skipped_days,
       first_date > min(eod_date) AS is_new,
       count(*) FILTER (eod_date > last_date) >= 10 AS is_delisted
FROM lives JOIN (SELECT DISTINCT se, eod_date FROM eod_quotes) USING (se)
GROUP BY se, symbol, first_date, last_date, quoted_days
