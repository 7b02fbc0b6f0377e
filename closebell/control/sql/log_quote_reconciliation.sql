-- uses: logged_days
WITH applied AS (
    SELECT se, try_strptime(quote_date, '%Y%m%d')::DATE AS day, fetch_ms
    FROM applied_fetches
    WHERE regexp_full_match(quote_date, '[0-9]{8}') AND day IS NOT NULL
),
quoted AS (
    SELECT se, eod_date AS day, count(DISTINCT symbol) AS quoted_symbols
    FROM eod_quotes
    GROUP BY ALL
),
days AS (
    SELECT se, day AS eod_date, is_done IS TRUE AS is_done, fetch_ms IS NOT NULL AS is_applied,
           coalesce(quoted_symbols, 0) AS symbols, is_pending IS TRUE AS is_pending
    FROM logged_days FULL JOIN applied USING (se, day) FULL JOIN quoted USING (se, day)
)
SELECT * FROM days WHERE is_done::INT + is_applied::INT + (symbols > 0)::INT IN (1, 2)
