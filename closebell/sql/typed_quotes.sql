-- One typed row for each quote of each well-formed response.
-- uses: quote_numbers
SELECT se, quote_date, fetch_ms, quote_no,
       max(text) FILTER (attribute = 'Symbol') AS symbol,
       max(price) FILTER (attribute = 'Open') AS open,
       max(price) FILTER (attribute = 'High') AS high,
       max(price) FILTER (attribute = 'Low') AS low,
       max(price) FILTER (attribute = 'Close') AS close,
       max(whole) FILTER (attribute = 'Volume') AS volume,
       bool_or(is_bad) AS has_bad_number
FROM quote_numbers
GROUP BY ALL
