-- Each distinct response with its status.
-- uses: xml_tags, typed_quotes
SELECT r.*,
       CASE WHEN regexp_full_match(quote_date, '[0-9]{8}')
            THEN try_strptime(quote_date, '%Y%m%d')::DATE END AS eod_date,
       CASE WHEN root.depth = 1 THEN coalesce(quotes, 0) END AS quote_count,
       CASE WHEN eod_date IS NULL THEN 'bad_date'
            WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN quote_count IS NULL THEN 'malformed'
            WHEN quote_count = 0 THEN 'no_quotes'
            WHEN named < quotes THEN 'missing_symbol'
            WHEN symbols < quotes THEN 'repeated_symbol'
            WHEN has_bad_number THEN 'bad_number'
            ELSE 'valid' END AS status
FROM (SELECT DISTINCT * FROM quote_payloads) r
LEFT JOIN (SELECT * FROM xml_tags WHERE depth = 1) root USING (se, quote_date, fetch_ms)
LEFT JOIN (
    SELECT se, quote_date, fetch_ms, count(*) AS quotes, count(symbol) AS named,
           count(DISTINCT symbol) AS symbols, bool_or(has_bad_number) AS has_bad_number
    FROM typed_quotes
    GROUP BY ALL
) USING (se, quote_date, fetch_ms)
