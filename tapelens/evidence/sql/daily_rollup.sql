SELECT symbol, bar_time::DATE AS trade_date, arg_min(open_price, bar_time) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       arg_max(close_price, bar_time) AS close_price, sum(volume)::BIGINT AS volume,
       count(*) AS bar_count, sum(close_price::DOUBLE * volume) / sum(volume) AS vwap
FROM silver_bars
WHERE volume > 0
GROUP BY ALL
