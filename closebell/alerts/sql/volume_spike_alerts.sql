-- uses: current_quotes
SELECT se, symbol, eod_date, volume,
       (median(volume) OVER earlier)::DOUBLE AS usual_volume,
       volume / usual_volume AS ratio
FROM current_quotes
WHERE volume > 0
WINDOW earlier AS (PARTITION BY se, symbol ORDER BY eod_date
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND volume >= 5 * usual_volume
