SELECT rule_id, subscriber_id,
       CASE WHEN coalesce(rule_kind, '') NOT IN ('above', 'below', 'volume') THEN 'unknown_kind'
            WHEN se IS NULL OR symbol IS NULL THEN 'no_listing'
            WHEN threshold IS NULL THEN 'no_threshold'
            WHEN valid_to < valid_from THEN 'empty_period'
            WHEN rule_kind = 'below' AND threshold <= 0.0001 THEN 'unreachable_level'
            WHEN first_date IS NULL THEN 'unknown_listing'
            WHEN valid_to < first_date THEN 'ends_before_listing'
            WHEN row_number() OVER alike > 1 THEN 'duplicate' END AS fault
FROM alert_rules
LEFT JOIN (SELECT se, symbol, min(eod_date) AS first_date FROM eod_quotes GROUP BY ALL)
     USING (se, symbol)
WINDOW alike AS (PARTITION BY subscriber_id, se, symbol, rule_kind, threshold, valid_from, valid_to
                 ORDER BY rule_id)
QUALIFY fault IS NOT NULL
