-- The valid responses, flagged if newest for their day and if not yet applied.
-- uses: verdicts
SELECT v.* EXCLUDE (payload, status),
       a.fetch_ms AS applied_ms,
       v.fetch_ms = max(v.fetch_ms) OVER (PARTITION BY se, quote_date) AS is_newest,
       coalesce(v.fetch_ms > a.fetch_ms, true) AS is_unapplied
FROM verdicts v
LEFT JOIN applied_fetches a USING (se, quote_date)
WHERE status = 'valid'
