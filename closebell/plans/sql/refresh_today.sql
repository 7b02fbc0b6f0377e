-- uses: rearmed_log, valid_responses, valid_quotes, current_quotes
WITH picked AS (
    SELECT l.se, file_extraction_id, eod_date
    FROM rearmed_log l
    JOIN valid_responses r ON r.se = l.se AND r.eod_date = l.day AND is_newest AND flag = 'N'
    QUALIFY row_number() OVER (PARTITION BY l.se ORDER BY file_extraction_id) = 1
),
loaded AS (
    SELECT se, symbol, eod_date, close
    FROM valid_quotes JOIN picked USING (se, eod_date)
    WHERE is_newest AND is_unapplied
),
moves AS (
    SELECT *, lag(close) OVER (PARTITION BY se, symbol ORDER BY eod_date) AS prev_close
    FROM (
        SELECT * FROM loaded
        UNION ALL
        SELECT se, symbol, eod_date, close
        FROM current_quotes ANTI JOIN loaded USING (se, symbol, eod_date)
    )
    WHERE close > 0
)
SELECT e.se, file_extraction_id, eod_date,
       (SELECT count(*) FROM loaded q WHERE q.se = e.se) AS quotes_loaded,
       (SELECT count(*) FROM moves m
        WHERE m.se = e.se AND m.eod_date = p.eod_date
          AND abs(close - prev_close) * 10 >= prev_close) AS alerts,
       (SELECT count(*) FROM rearmed_log l
        WHERE l.se = e.se AND flag = 'N'
          AND l.file_extraction_id IS DISTINCT FROM p.file_extraction_id) AS pending_left
FROM exchanges e
LEFT JOIN picked p ON p.se = e.se
