-- uses: quote_log, current_quotes
WITH quotes AS (
    SELECT *, greatest(coalesce(volume, 0), 0) AS traded
    FROM current_quotes q
    WHERE close > 0
      AND EXISTS (SELECT 1 FROM quote_log l WHERE flag = 'Y' AND l.se = q.se AND day = eod_date)
      AND eod_date IN (
          SELECT day FROM quote_log
          WHERE flag = 'Y' AND (bv_processed_flag IS DISTINCT FROM 'Y'
                                OR bv_refresh_start_date < file_processed_date))
)
SELECT symbol, eod_date,
       count(*) OVER security AS venues,
       se AS primary_se,
       open,
       max(high) FILTER (high > 0) OVER security AS high,
       min(low) FILTER (low > 0) OVER security AS low,
       close,
       (sum(traded) OVER security)::DECIMAL(38,0) AS volume
FROM quotes
WINDOW security AS (PARTITION BY symbol, eod_date)
QUALIFY row_number() OVER (PARTITION BY symbol, eod_date ORDER BY traded DESC, se) = 1
