-- uses: valid_quotes
SELECT se, symbol, eod_date, fetch_ms,
       lag(fetch_ms) OVER polls AS prev_fetch_ms,
       close,
       (close - lag(close) OVER polls)::DECIMAL(19,4) AS close_change,
       volume - lag(volume, 1, 0) OVER polls AS volume_added
FROM valid_quotes
WHERE timezone('America/New_York', timezone('UTC', epoch_ms(fetch_ms)))::DATE = eod_date
WINDOW polls AS (PARTITION BY se, symbol, eod_date ORDER BY fetch_ms)
