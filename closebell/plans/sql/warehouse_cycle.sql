-- uses: cycle_rows, cycle_runs, valid_quotes, current_quotes
WITH days AS (SELECT DISTINCT se, day AS eod_date, quotes_loaded FROM cycle_rows WHERE is_served),
loaded AS (
    SELECT se, symbol, eod_date, n.close,
           o.load_date IS NULL OR (n.open, n.high, n.low, n.close, n.volume)
               IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume) AS is_added
    FROM valid_quotes n
    JOIN days USING (se, eod_date)
    LEFT JOIN current_quotes o USING (se, symbol, eod_date)
    WHERE is_newest AND is_unapplied
),
vault AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT se, symbol, eod_date, close, false
    FROM current_quotes ANTI JOIN loaded USING (se, symbol, eod_date)
),
moves AS (
    SELECT *, lag(close) OVER (PARTITION BY se, symbol ORDER BY eod_date) AS prev_close
    FROM vault
    WHERE close > 0
)
SELECT se, eod_date, quotes_loaded,
       (SELECT count(*) FROM vault v WHERE v.se = d.se AND v.eod_date = d.eod_date AND is_added)
           AS versions_added,
       (SELECT count(*) FROM vault v WHERE v.se = d.se AND v.eod_date = d.eod_date) AS vault_quotes,
       (SELECT count(*) FROM moves m
        WHERE m.se = d.se AND m.eod_date = d.eod_date AND abs(close - prev_close) * 10 >= prev_close
          AND strftime(m.eod_date, '%Y%m%d') || 'STOCKALERT' IN (FROM cycle_runs)) AS alerts
FROM days d
