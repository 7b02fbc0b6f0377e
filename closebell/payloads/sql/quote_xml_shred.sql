-- uses: xml_attributes
SELECT se, quote_date, fetch_ms, quote_no,
       max(text) FILTER (attribute = 'Symbol') AS symbol,
       max(text) FILTER (attribute = 'Open') AS open,
       max(text) FILTER (attribute = 'High') AS high,
       max(text) FILTER (attribute = 'Low') AS low,
       max(text) FILTER (attribute = 'Close') AS close,
       max(text) FILTER (attribute = 'Volume') AS volume
FROM xml_attributes
GROUP BY ALL
