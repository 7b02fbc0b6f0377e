-- uses: series
SELECT se, eod_date,
       count(*) AS listings,
       count(*) FILTER (close > prev_close) AS advancers,
       count(*) FILTER (close < prev_close) AS decliners,
       count(*) FILTER (close = prev_close) AS unchanged,
       coalesce(sum(s.volume) FILTER (s.volume > 0), 0)::BIGINT AS volume,
       coalesce(sum(close::DOUBLE * s.volume) FILTER (s.volume > 0), 0) AS turnover,
       (sum(advancers - decliners) OVER (PARTITION BY se ORDER BY eod_date))::BIGINT
           AS advance_decline_line
FROM series s
GROUP BY se, eod_date
