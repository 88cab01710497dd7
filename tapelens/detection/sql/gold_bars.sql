-- uses: current_bars
-- Quotients are scaled to whole numbers before dividing, so that exact halves stay exact.
SELECT symbol, sector, bar_time, bar_date, bar_hour, bar_minute,
       open_price, high_price, low_price, close_price, volume, tick_count,
       round(((close_price - open_price) * 10000)::HUGEINT * 1000000
             / nullif((open_price * 10000)::BIGINT, 0)) / 10000 AS price_change_pct,
       round(close_price::DECIMAL(19, 4) * volume, 2)::DECIMAL(30, 2) AS dollar_volume,
       high_price - low_price AS bar_range,
       processed_at
FROM current_bars
WHERE volume > 0
