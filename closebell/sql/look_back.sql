-- Each listed exchange's trading days among the 180 days before 2024-01-17.
-- uses: trading_days
SELECT se, day, strftime(day, '%Y%m%d') || '-00:00:00' || se AS file_extraction_id
FROM exchanges
JOIN trading_days ON day BETWEEN DATE '2024-01-17' - 180 AND DATE '2024-01-16'
