-- Today's log id of each listed exchange, if today is a trading day.
-- uses: trading_days
SELECT se, day, '20240117-00:00:00' || se AS file_extraction_id
FROM exchanges
JOIN trading_days ON day = DATE '2024-01-17'
