-- uses: current_quotes
SELECT * EXCLUDE (load_date)
FROM current_quotes
