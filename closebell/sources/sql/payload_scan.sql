SELECT DISTINCT se, quote_date, fetch_ms, strlen(payload) AS file_size,
       sha256(payload) AS payload_sha256
FROM quote_payloads
WHERE payload <> ''
