SELECT se, quote_date, fetch_ms,
       lag(fetch_ms) OVER polls AS prev_fetch_ms,
       strlen(payload) AS file_size,
       CASE lag(payload) OVER polls = payload
            WHEN true THEN 'same' WHEN false THEN 'changed' ELSE 'first' END AS status,
       sha256(payload) AS file_hk,
       sha256(lag(payload) OVER polls) AS file_hk_prev
FROM (SELECT DISTINCT * FROM quote_payloads WHERE payload IS NOT NULL)
WINDOW polls AS (PARTITION BY se, quote_date ORDER BY fetch_ms)
