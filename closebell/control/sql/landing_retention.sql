-- uses: verdicts, valid_responses, logged_days
SELECT v.se, v.quote_date, v.fetch_ms,
       CASE WHEN status <> 'valid' THEN 'invalid'
            WHEN is_newest AND (is_unapplied OR is_pending) THEN 'needed'
            WHEN v.fetch_ms = applied_ms THEN 'loaded'
            ELSE 'superseded' END AS state,
       coalesce(strlen(payload), 0) AS payload_bytes
FROM verdicts v
LEFT JOIN valid_responses r USING (se, quote_date, fetch_ms)
LEFT JOIN logged_days l ON l.se = v.se AND l.day = r.eod_date
