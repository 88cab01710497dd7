-- uses: gold_bars, snapshot
WITH latest AS (
    SELECT * FROM gold_bars
    WHERE bar_time >= (SELECT now - INTERVAL 30 MINUTES FROM snapshot)
    QUALIFY bar_time = max(bar_time) OVER (PARTITION BY symbol)
)
SELECT sector, count(*) AS symbol_count,
       round(sum(round(price_change_pct * 10000)) / (10 * count(price_change_pct))) / 1000
           AS avg_price_change_pct,
       round(stddev_samp(round(price_change_pct * 10000)) / 10) / 1000 AS stddev_price_change,
       sum(dollar_volume) AS total_dollar_volume,
       ((sum(dollar_volume) * 200 + count(*))::HUGEINT // (2 * count(*)) * 0.01)::DECIMAL(30, 2)
           AS avg_dollar_volume,
       count(*) FILTER (price_change_pct > 0) AS symbols_up,
       count(*) FILTER (price_change_pct < 0) AS symbols_down,
       count(*) FILTER (price_change_pct = 0) AS symbols_flat,
       max(bar_time) AS as_of,
       (SELECT now FROM snapshot) AS computed_at
FROM latest
GROUP BY sector
