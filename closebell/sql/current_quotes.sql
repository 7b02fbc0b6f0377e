-- The latest load of each listing and date.
SELECT *
FROM eod_quotes
QUALIFY row_number() OVER (PARTITION BY se, symbol, eod_date ORDER BY load_date DESC) = 1
