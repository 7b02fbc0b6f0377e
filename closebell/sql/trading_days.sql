-- The weekdays from 1990 to 2039 that are no bank holiday.
SELECT d::DATE AS day
FROM generate_series(TIMESTAMP '1990-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) AS t(d)
WHERE isodow(d) <= 5
  AND NOT EXISTS (SELECT 1 FROM bank_holidays WHERE se_bank_holiday::DATE = d::DATE)
