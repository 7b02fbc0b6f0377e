-- uses: trading_days, logged_days
WITH starts AS (
    SELECT se, least(min(day), DATE '2023-07-21') AS start
    FROM exchanges LEFT JOIN logged_days USING (se)
    GROUP BY se
),
days AS (
    SELECT se, day, row_number() OVER (PARTITION BY se ORDER BY day) AS day_no
    FROM starts JOIN trading_days ON day BETWEEN start AND DATE '2024-01-16'
),
open_days AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY se ORDER BY day) AS run
    FROM days LEFT JOIN logged_days USING (se, day)
    WHERE is_done IS NOT TRUE
)
SELECT se, min(day) AS first_day, max(day) AS last_day, count(*) AS trading_days,
       count(*) FILTER (is_pending) AS pending_days,
       count(*) FILTER (is_pending IS NOT TRUE AND day < DATE '2023-07-21') AS lost_days
FROM open_days
GROUP BY se, run
