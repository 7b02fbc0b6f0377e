-- uses: valid_quotes, current_quotes
SELECT se, symbol, eod_date, n.open, n.high, n.low, n.close, n.volume,
       symbol NOT IN (SELECT symbol FROM eod_quotes) AS new_symbol,
       NOT EXISTS (SELECT 1 FROM eod_quotes h WHERE h.se = n.se AND h.symbol = n.symbol)
           AS new_listing,
       o.load_date IS NOT NULL AS replaces
FROM valid_quotes n
LEFT JOIN current_quotes o USING (se, symbol, eod_date)
WHERE is_newest AND is_unapplied
  AND (o.load_date IS NULL
       OR (n.open, n.high, n.low, n.close, n.volume)
          IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume))
