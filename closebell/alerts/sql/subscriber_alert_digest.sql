-- uses: fired_rules
SELECT subscriber_id, eod_date,
       count(DISTINCT (se, symbol)) AS listings,
       count(DISTINCT (se, symbol, threshold)) FILTER (rule_kind = 'above') AS above_alerts,
       count(DISTINCT (se, symbol, threshold)) FILTER (rule_kind = 'below') AS below_alerts,
       count(DISTINCT (se, symbol, threshold)) FILTER (rule_kind = 'volume') AS volume_alerts
FROM fired_rules
WHERE subscriber_id IS NOT NULL
GROUP BY subscriber_id, eod_date
