SELECT rule_id, subscriber_id, eod_date, load_date, close, volume
FROM alert_rules JOIN eod_quotes USING (se, symbol)
WHERE (valid_from IS NULL OR eod_date >= valid_from)
  AND (valid_to IS NULL OR eod_date <= valid_to)
  AND (rule_kind = 'above' AND close > threshold
       OR rule_kind = 'below' AND close > 0 AND close < threshold
       OR rule_kind = 'volume' AND volume > threshold)
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY load_date, eod_date) = 1
