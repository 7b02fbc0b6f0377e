-- uses: valid_quotes, quote_log
SELECT se, symbol, eod_date, open, high, low, close, volume
FROM valid_quotes q
WHERE is_newest
  AND EXISTS (SELECT 1 FROM quote_log l WHERE flag = 'N' AND l.se = q.se AND l.day = q.eod_date)
