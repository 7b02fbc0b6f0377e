-- The quotes of the valid responses.
-- uses: valid_responses, typed_quotes
SELECT se, symbol, eod_date, open, high, low, close, volume,
       quote_date, fetch_ms, is_newest, is_unapplied
FROM valid_responses
JOIN typed_quotes USING (se, quote_date, fetch_ms)
