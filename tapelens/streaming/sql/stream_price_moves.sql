-- uses: stream_closed_bars
WITH lagged AS (
    SELECT symbol, bar_time, close_price AS current_price,
           lag(close_price, 5) OVER (PARTITION BY symbol ORDER BY bar_time) AS close_5min_ago,
           round(close_5min_ago * 10000) AS base, round(close_price * 10000) - base AS move
    FROM stream_closed_bars
    WHERE volume > 0
)
SELECT symbol, bar_time, current_price, close_5min_ago,
       round(move * 100000 / base) / 1000 AS price_change_5min_pct,
       if(move > 0, 'up', 'down') AS move_direction,
       CASE WHEN abs(price_change_5min_pct) > 5 THEN 'extreme'
            WHEN abs(price_change_5min_pct) > 3 THEN 'high' ELSE 'medium' END AS severity_label
FROM lagged
WHERE base > 0 AND abs(move) * 50 > base
