-- The listed exchanges' log rows once today's have been inserted or re-armed.
-- uses: quote_log, todays_ids
SELECT coalesce(l.se, t.se) AS se,
       CASE WHEN l.seq_no IS NULL THEN t.day ELSE l.day END AS day,
       file_extraction_id,
       CASE WHEN t.se IS NULL THEN flag ELSE 'N' END AS flag
FROM (SELECT * FROM quote_log WHERE se IN (SELECT se FROM exchanges)) l
FULL JOIN todays_ids t USING (file_extraction_id)
