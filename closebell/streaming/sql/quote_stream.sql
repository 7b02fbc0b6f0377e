-- uses: valid_quotes
SELECT se, symbol, eod_date, open, high, low, close, volume, fetch_ms
FROM valid_quotes
WHERE is_newest AND is_unapplied
