WITH loads AS (
    SELECT q.*, r.seq_no, CASE WHEN db_processed_flag = 'Y' THEN db_processed_date END AS ran_at
    FROM eod_quotes q
    LEFT JOIN src_db_log r
           ON data_package_id = 'DP003'
          AND db_extraction_id = strftime(eod_date, '%Y%m%d') || 'STOCKALERT'
)
SELECT eod_date, max(load_date) AS last_load,
       CASE WHEN seq_no IS NULL THEN 'never_run'
            WHEN ran_at IS NULL THEN 'open'
            WHEN ran_at < last_load THEN 'stale'
            ELSE 'current' END AS status,
       count(DISTINCT (se, symbol)) FILTER (ran_at IS NULL OR load_date > ran_at) AS unseen_listings
FROM loads
GROUP BY eod_date, seq_no, ran_at
