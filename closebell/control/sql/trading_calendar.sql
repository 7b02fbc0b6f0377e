SELECT se,
       lvl::INT AS lvl,
       DATE '2024-01-17' - lvl::INT AS extraction_date,
       (dayofweek(extraction_date) + 1)::INT AS day_of_week,
       holiday IS NOT NULL AS is_holiday,
       isodow(extraction_date) <= 5 AND NOT is_holiday AS is_trading_day,
       strftime(extraction_date, '%Y%m%d') || '-00:00:00' || se AS file_extraction_id,
       strftime(extraction_date, '%Y%m%d') || 'STOCKALERT' AS db_extraction_id
FROM (SELECT se, unnest(generate_series(1, 180)) AS lvl FROM exchanges)
LEFT JOIN (SELECT DISTINCT se_bank_holiday::DATE AS holiday FROM bank_holidays)
       ON holiday = DATE '2024-01-17' - lvl::INT
