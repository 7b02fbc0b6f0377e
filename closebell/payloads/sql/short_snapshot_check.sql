-- uses: valid_quotes
WITH snapshots AS (
    SELECT se, eod_date, fetch_ms, list(symbol) AS sent
    FROM valid_quotes
    WHERE is_newest
    GROUP BY ALL
),
days AS (
    SELECT se, eod_date AS baseline_date, list(DISTINCT symbol) AS known
    FROM eod_quotes
    GROUP BY ALL
),
checks AS (
    SELECT s.*, baseline_date, coalesce(known, []) AS baseline
    FROM snapshots s
    ASOF LEFT JOIN days d ON d.se = s.se AND baseline_date < eod_date
)
SELECT se, eod_date, fetch_ms, baseline_date,
       len(baseline) AS expected,
       len([s FOR s IN baseline IF s NOT IN sent]) AS absent,
       len([s FOR s IN sent IF s NOT IN baseline]) AS unexpected,
       absent * 5 > expected AS is_short
FROM checks
