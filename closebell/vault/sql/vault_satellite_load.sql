WITH versions AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM eod_quotes)
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM
        lag((open, high, low, close, volume))
            OVER (PARTITION BY se, symbol, eod_date ORDER BY load_date)
)
SELECT se, symbol, eod_date, load_date,
       row_number() OVER (PARTITION BY se, symbol, eod_date ORDER BY load_date)::INT AS version_no,
       open, high, low, close, volume
FROM versions
