-- The pairs of listings on one exchange whose returns correlate by 0.9 or more.
-- uses: series
SELECT a.se, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM series a
JOIN series b ON a.se = b.se AND a.eod_date = b.eod_date AND a.symbol < b.symbol
WHERE a.quote_no > 1 AND b.quote_no > 1
GROUP BY ALL
HAVING common_days >= 60 AND correlation >= 0.9 AND NOT isnan(correlation)
