-- Each attribute of each quote, decoded. A quote without attributes has one row of nulls.
-- uses: xml_tags
WITH quotes AS (
    SELECT se, quote_date, fetch_ms, tag,
           row_number() OVER (PARTITION BY se, quote_date, fetch_ms ORDER BY place)::INT
               AS quote_no,
           regexp_extract_all(token, '[\w:.-]+\s*=\s*("[^"]*"|''[^'']*'')') AS pairs
    FROM xml_tags
    WHERE depth = 3
),
attributes AS (
    SELECT * EXCLUDE (pairs), unnest(CASE WHEN len(pairs) = 0 THEN [NULL] ELSE pairs END) AS pair
    FROM quotes
)
SELECT * EXCLUDE (pair),
       regexp_extract(pair, '^[\w:.-]+') AS attribute,
       array_to_string([
           CASE WHEN piece LIKE '&#x%' THEN chr(('0' || piece[3:-2])::INT)
                WHEN piece LIKE '&#%' THEN chr(piece[3:-2]::INT)
                WHEN piece LIKE '&%' THEN
                    MAP {'lt': '<', 'gt': '>', 'amp': '&', 'quot': '"', 'apos': ''''}[piece[2:-2]]
                ELSE piece END
           FOR piece IN regexp_extract_all(
               regexp_extract(pair, '(?s)["''](.*)["'']$', 1), '&[^;]+;|[^&]+|^$')
       ], '') AS text
FROM attributes
