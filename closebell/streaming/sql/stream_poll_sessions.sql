WITH polls AS (
    SELECT *, fetch_ms - lag(fetch_ms) OVER (PARTITION BY se ORDER BY fetch_ms) AS silence
    FROM (SELECT DISTINCT se, quote_date, fetch_ms FROM quote_payloads)
),
sessions AS (
    SELECT *,
           count(*) FILTER (silence >= 5400000) OVER (PARTITION BY se ORDER BY fetch_ms) AS stretch
    FROM polls
)
SELECT se, min(fetch_ms) AS first_fetch_ms, max(fetch_ms) AS last_fetch_ms,
       count(*) AS responses, count(DISTINCT quote_date) AS quote_dates
FROM sessions
GROUP BY se, stretch
