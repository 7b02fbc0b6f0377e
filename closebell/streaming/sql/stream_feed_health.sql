-- uses: verdicts
SELECT floor(fetch_ms / 3600000)::BIGINT * 3600000 AS hour_ms,
       count(*) AS responses,
       count(*) FILTER (status = 'valid') AS valid_responses,
       coalesce(sum(quote_count) FILTER (status = 'valid'), 0)::BIGINT AS quotes,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(DISTINCT se) AS exchanges,
       count(DISTINCT se) - count(DISTINCT se) FILTER (status = 'valid') AS failing_exchanges
FROM verdicts
GROUP BY hour_ms
