-- uses: fired_rules
SELECT rule_id, eod_date, subscriber_id, se, symbol, rule_kind, threshold, close, prev_close, volume
FROM fired_rules
