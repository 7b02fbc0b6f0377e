-- uses: valid_quotes, current_quotes
WITH incoming AS (
    SELECT se, symbol, eod_date, struct_pack(open, high, low, close, volume) AS sent
    FROM valid_quotes
    WHERE is_newest AND is_unapplied
),
target AS (
    SELECT se, symbol, eod_date, struct_pack(open, high, low, close, volume) AS held
    FROM current_quotes SEMI JOIN incoming USING (se, eod_date)
)
SELECT se, symbol, eod_date,
       CASE WHEN held IS NULL THEN 'insert' WHEN sent IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       unnest(coalesce(sent, held)),
       held.close AS old_close
FROM incoming FULL JOIN target USING (se, symbol, eod_date)
WHERE sent IS DISTINCT FROM held
