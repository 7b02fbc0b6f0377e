-- Each attribute with the number that it spells, if that fits its column.
-- uses: xml_attributes
SELECT *,
       attribute IN ('Open', 'High', 'Low', 'Close', 'Volume') AS is_value,
       regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AS is_number,
       CASE WHEN is_number THEN TRY_CAST(trim(text) AS DECIMAL(38,16)) END AS number,
       TRY_CAST(round(number, 4) AS DECIMAL(18,4)) AS price,
       TRY_CAST(round(number, 0) AS BIGINT) AS whole,
       is_value AND CASE attribute WHEN 'Volume' THEN whole IS NULL ELSE price IS NULL END AS is_bad
FROM xml_attributes
