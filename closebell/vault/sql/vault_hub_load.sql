SELECT 'exchange' AS hub, se AS business_key, sha256(se) AS hash_key, min(load_date) AS load_date
FROM eod_quotes
GROUP BY se
UNION ALL
SELECT 'symbol', symbol, sha256(symbol), min(load_date)
FROM eod_quotes
GROUP BY symbol
