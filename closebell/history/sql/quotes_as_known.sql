-- uses: current_quotes
WITH known AS (
    SELECT *
    FROM eod_quotes
    WHERE load_date <= TIMESTAMP '2023-12-01 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY se, symbol, eod_date ORDER BY load_date DESC) = 1
),
changes AS (
    SELECT se, symbol, eod_date, min(l.load_date) AS changed_at
    FROM known k JOIN eod_quotes l USING (se, symbol, eod_date)
    WHERE l.load_date > k.load_date
      AND (k.open, k.high, k.low, k.close, k.volume)
          IS DISTINCT FROM (l.open, l.high, l.low, l.close, l.volume)
    GROUP BY ALL
)
SELECT k.*, changed_at,
       (k.open, k.high, k.low, k.close, k.volume)
           IS NOT DISTINCT FROM (c.open, c.high, c.low, c.close, c.volume) AS still_current
FROM known k
JOIN current_quotes c USING (se, symbol, eod_date)
LEFT JOIN changes USING (se, symbol, eod_date)
