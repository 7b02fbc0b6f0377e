-- uses: valid_quotes
WITH polls AS (
    SELECT se, quote_date, fetch_ms,
           list(symbol) AS symbols,
           list((symbol, open, high, low, close, volume)::VARCHAR) AS quotes,
           lag(fetch_ms) OVER day AS prev_fetch_ms,
           lag(symbols) OVER day AS prev_symbols,
           lag(quotes) OVER day AS prev_quotes
    FROM valid_quotes
    GROUP BY se, quote_date, fetch_ms
    WINDOW day AS (PARTITION BY se, quote_date ORDER BY fetch_ms)
)
SELECT se, quote_date, fetch_ms, prev_fetch_ms,
       len([s FOR s IN symbols IF s NOT IN prev_symbols]) AS added,
       len([s FOR s IN prev_symbols IF s NOT IN symbols]) AS withdrawn,
       len([q FOR q IN quotes IF q NOT IN prev_quotes]) - added AS changed,
       len([q FOR q IN quotes IF q IN prev_quotes]) AS unchanged
FROM polls
WHERE prev_fetch_ms IS NOT NULL
