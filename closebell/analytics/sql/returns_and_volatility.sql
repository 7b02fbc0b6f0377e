-- uses: series
SELECT se, symbol, eod_date, close, prev_close,
       (eod_date - prev_date)::INT AS gap_days,
       daily_return,
       CASE WHEN quote_no > 20 THEN sqrt(252) * stddev_samp(daily_return)
           OVER (PARTITION BY se, symbol ORDER BY eod_date ROWS 19 PRECEDING) END AS volatility_20
FROM series
WHERE quote_no > 1
