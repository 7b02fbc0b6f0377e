-- uses: current_quotes
SELECT se, symbol, grain, date_trunc(grain, eod_date)::DATE AS period_start,
       first(open ORDER BY eod_date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high,
       min(low) AS low,
       last(close ORDER BY eod_date) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume,
       count(*) AS quoted_days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM current_quotes)
GROUP BY ALL
