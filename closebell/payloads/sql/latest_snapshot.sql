-- uses: valid_responses
SELECT se, quote_date, fetch_ms, applied_ms, quote_count,
       count(*) OVER (PARTITION BY se, quote_date) - 1 AS superseded
FROM valid_responses
QUALIFY is_newest AND is_unapplied
