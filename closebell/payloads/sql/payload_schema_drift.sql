-- uses: xml_attributes
WITH names AS (
    SELECT * REPLACE (regexp_replace(tag, '.*:', '') AS tag,
                      regexp_replace(attribute, '.*:', '') AS attribute)
    FROM xml_attributes a
    WHERE NOT regexp_matches(a.attribute, '^xmlns(:|$)')
)
SELECT se, tag, attribute,
       count(DISTINCT (quote_date, fetch_ms, quote_no)) AS quotes,
       count(DISTINCT (quote_date, fetch_ms)) AS responses,
       min(fetch_ms) AS first_fetch_ms,
       max(fetch_ms) AS last_fetch_ms,
       attribute IN ('Symbol', 'Open', 'High', 'Low', 'Close', 'Volume') AS expected
FROM names
GROUP BY se, tag, attribute
