-- uses: verdicts
SELECT se, quote_date, fetch_ms, status, quote_count
FROM verdicts
