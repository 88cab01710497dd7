-- uses: live_results, corrected_results
SELECT symbol, bar_time, fixed.sector, fixed.open_price, fixed.high_price, fixed.low_price,
       fixed.close_price, fixed.volume, fixed.tick_count,
       CASE WHEN live.tick_count IS NULL THEN 'added'
            WHEN fixed.tick_count IS NULL THEN 'removed'
            WHEN (live.sector, live.open_price, live.high_price, live.low_price, live.close_price,
                  live.volume, live.tick_count) IS DISTINCT FROM
                 (fixed.sector, fixed.open_price, fixed.high_price, fixed.low_price,
                  fixed.close_price, fixed.volume, fixed.tick_count) THEN 'changed'
            ELSE 'same' END AS bar_change,
       live.price_change_5min_pct AS old_move_pct, fixed.price_change_5min_pct AS new_move_pct,
       live.volume_zscore AS old_zscore, fixed.volume_zscore AS new_zscore
FROM live_results AS live FULL JOIN corrected_results AS fixed USING (symbol, bar_time)
WHERE bar_change != 'same' OR old_move_pct IS DISTINCT FROM new_move_pct
   OR old_zscore IS DISTINCT FROM new_zscore
