-- Each subscriber's rule with the series quotes on which it fires.
-- uses: series
SELECT *
FROM alert_rules JOIN series USING (se, symbol)
WHERE (valid_from IS NULL OR eod_date >= valid_from)
  AND (valid_to IS NULL OR eod_date <= valid_to)
  AND (rule_kind = 'above' AND prev_close <= threshold AND threshold < close
       OR rule_kind = 'below' AND prev_close >= threshold AND threshold > close
       OR rule_kind = 'volume' AND volume > threshold)
