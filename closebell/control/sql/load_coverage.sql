-- uses: look_back, logged_days
SELECT se,
       count(*) FILTER (is_done) AS done_days,
       count(*) FILTER (is_pending AND NOT is_done) AS pending_days,
       count(*) FILTER (NOT is_pending AND NOT is_done) AS unknown_days,
       count(*) FILTER (is_done IS NULL) AS missing_days,
       (SELECT max(day) FROM logged_days l WHERE l.se = d.se AND l.is_done) AS last_done,
       (SELECT min(day) FROM logged_days l WHERE l.se = d.se AND l.is_pending) AS oldest_pending
FROM look_back d
LEFT JOIN logged_days USING (se, day)
GROUP BY d.se
