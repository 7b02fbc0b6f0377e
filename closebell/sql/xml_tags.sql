-- The tags of each well-formed response, with their depth. This covers the XML that the feed uses:
-- no CDATA and no document type.
WITH tokens AS (
    SELECT se, quote_date, fetch_ms, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(payload,
            '(?s)<!--.*?-->|<\?.*?\?>|</[\w:.-]+\s*>'
            || '|<[\w:.-]+(?:\s+[\w:.-]+\s*=\s*(?:"[^<"]*"|''[^<'']*''))*\s*/?>|[^<]+|<') AS found
        FROM (SELECT DISTINCT * FROM quote_payloads)
    )
),
steps AS (
    SELECT *,
           regexp_extract(token, '^</?([\w:.-]+)', 1) AS tag,
           CASE WHEN token LIKE '</%' THEN -1
                WHEN token LIKE '<_%' AND token NOT LIKE '%/>' THEN 1
                ELSE 0 END AS step
    FROM tokens
    WHERE token NOT LIKE '<!--%' AND token NOT LIKE '<?%'
),
nested AS (
    SELECT *,
           sum(step) OVER (PARTITION BY se, quote_date, fetch_ms ORDER BY place)
               + (step < 1)::INT AS depth
    FROM steps
),
paired AS (
    SELECT *,
           lag(tag) OVER (PARTITION BY se, quote_date, fetch_ms, depth ORDER BY place) AS opener
    FROM nested
)
SELECT *
FROM paired
WINDOW response AS (PARTITION BY se, quote_date, fetch_ms)
QUALIFY tag <> '' AND step >= 0
    AND sum(step) OVER response = 0
    AND count_if(depth = 1 AND tag <> '' AND step >= 0) OVER response = 1
    AND NOT bool_or(
        token = '<'
        OR depth < 1
        OR (step = -1 AND opener IS DISTINCT FROM tag)
        OR (tag = '' AND depth = 1 AND regexp_matches(token, '\S'))
        OR contains(regexp_replace(token, '&(amp|lt|gt|quot|apos|#\w+);', '', 'g'), '&')
    ) OVER response
