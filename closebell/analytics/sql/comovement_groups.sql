-- uses: series, linked_listings
WITH RECURSIVE links AS (
    SELECT se, symbol_a AS reached, symbol_b AS neighbour FROM linked_listings
    UNION ALL
    SELECT se, symbol_b, symbol_a FROM linked_listings
),
reach AS (
    SELECT DISTINCT se, symbol, symbol AS reached FROM series
    UNION
    SELECT se, symbol, neighbour FROM reach JOIN links USING (se, reached)
)
SELECT se, symbol, min(reached) AS group_symbol, count(*) AS group_size
FROM reach
GROUP BY se, symbol
