-- uses: linked_listings
SELECT se, symbol_a, symbol_b, common_days, correlation
FROM linked_listings
