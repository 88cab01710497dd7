-- uses: recent_bars
WITH lagged AS (
    SELECT *, lag(close_price, 5) OVER bars AS close_5min_ago,
           lag(ticks, 5) OVER bars AS ticks_5, lag(ticks) OVER bars AS ticks_1
    FROM (SELECT *, (close_price * 10000)::BIGINT AS ticks FROM recent_bars)
    WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
)
SELECT symbol, sector, bar_time, bar_date, bar_hour, close_price AS current_price,
       close_5min_ago, volume,
       if(ticks_5 > 0, round((ticks - ticks_5) * 100000 / ticks_5) / 1000, 0)
           AS price_change_5min_pct,
       if(ticks_1 > 0, round((ticks - ticks_1) * 100000 / ticks_1) / 1000, 0)
           AS price_change_1min_pct,
       ticks_5 > 0 AND abs(ticks - ticks_5) * 50 > ticks_5 AS is_anomaly,
       ['down', 'flat', 'up'][sign(ticks - ticks_5) + 2] AS move_direction
FROM lagged
WHERE close_5min_ago IS NOT NULL
