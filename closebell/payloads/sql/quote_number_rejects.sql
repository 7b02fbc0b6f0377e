-- uses: quote_numbers, typed_quotes
SELECT se, quote_date, fetch_ms, quote_no, attribute, symbol, text AS raw_text,
       CASE WHEN is_number THEN 'overflow' ELSE 'not_numeric' END AS reason
FROM quote_numbers
JOIN typed_quotes USING (se, quote_date, fetch_ms, quote_no)
WHERE is_bad
