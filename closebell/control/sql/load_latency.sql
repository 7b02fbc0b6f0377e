-- uses: quote_log
WITH months AS (
    SELECT se, date_trunc('month', day)::DATE AS month_start,
           list_sort(list(floor(
               date_diff('microsecond', day + INTERVAL 16 HOUR, file_processed_date) / 1e6
           )::BIGINT)) AS delays
    FROM quote_log
    WHERE flag = 'Y' AND day IS NOT NULL AND file_processed_date IS NOT NULL
    GROUP BY ALL
)
SELECT se, month_start, len(delays) AS loads,
       delays[(loads + 1) // 2] AS median_s,
       delays[(95 * loads + 99) // 100] AS p95_s,
       delays[loads] AS max_s,
       len([d FOR d IN delays IF d > 86400]) AS late_loads
FROM months
