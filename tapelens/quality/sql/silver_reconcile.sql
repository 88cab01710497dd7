-- uses: minute_bars
SELECT symbol, bar_time,
       built.close_price AS rebuilt_close, built.volume AS rebuilt_volume,
       built.tick_count AS rebuilt_ticks,
       held.close_price::DOUBLE AS stored_close, held.volume AS stored_volume,
       held.tick_count AS stored_ticks,
       CASE WHEN held.symbol IS NULL THEN 'missing'
            WHEN abs(rebuilt_close - stored_close) < 0.00005 AND rebuilt_volume = stored_volume
             AND rebuilt_ticks = stored_ticks THEN 'same'
            ELSE 'differs' END AS status
FROM minute_bars AS built LEFT JOIN silver_bars AS held USING (symbol, bar_time)
WHERE built.close_price IS NOT NULL AND bar_time <= (SELECT max(bar_time) FROM silver_bars)
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY built.sector) = 1
