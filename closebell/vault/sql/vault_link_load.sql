SELECT se, symbol, sha256(length(se) || ':' || se || symbol) AS listing_hk,
       sha256(se) AS exchange_hk, sha256(symbol) AS symbol_hk, min(load_date) AS load_date
FROM eod_quotes
GROUP BY se, symbol
