SELECT DISTINCT se, quote_date, fetch_ms,
       timezone('America/New_York', timezone('UTC', epoch_ms(fetch_ms))) AS local_time,
       hour(local_time) >= 9 AND isodow(local_time) <= 5 AS regular_hours
FROM quote_payloads
WHERE hour(local_time) BETWEEN 4 AND 16
