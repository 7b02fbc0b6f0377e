SELECT DISTINCT *
FROM eod_quotes
QUALIFY eod_date >= DATE '2023-07-21'
     OR load_date >= eod_date + INTERVAL 16 HOUR
     OR load_date = max(load_date) OVER (PARTITION BY se, symbol, eod_date)
