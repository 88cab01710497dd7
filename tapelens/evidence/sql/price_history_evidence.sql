WITH days AS (
    SELECT *, close_price::VARCHAR::DECIMAL(30, 15) AS exact_close,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS age
    FROM (SELECT DISTINCT * FROM daily_bars WHERE close_price > 0 AND NOT isnan(close_price))
    QUALIFY age <= 20
),
figures AS (
    SELECT symbol, count(*) AS days,
           coalesce(sum(volume) // nullif(count(volume), 0), 0)::BIGINT AS avg_daily_volume,
           round(sum(exact_close) * 100 / count(*)) / 100 AS avg_close_price,
           max(high_price) FILTER (NOT isnan(high_price)) AS high,
           min(low_price) FILTER (NOT isnan(low_price)) AS low,
           arg_max(exact_close, age) FILTER (age <= 5) AS first_close,
           round((arg_min(exact_close, age) - first_close) * 10000 / first_close) / 100 + 0
               AS trend_pct
    FROM days
    GROUP BY symbol
)
SELECT symbol, coalesce(days, 0)::INT AS days_used, avg_daily_volume, avg_close_price,
       round(high::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS period_high,
       round(low::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS period_low,
       trend_pct,
       CASE WHEN trend_pct > 0 THEN 'up' WHEN days > 0 THEN 'down' END AS trend_direction,
       format('5d trend {}{:.2f}% ({}), avg vol {:,}', if(trend_pct < 0, '-', '+'), abs(trend_pct),
              trend_direction, avg_daily_volume) AS assessment,
       if(days IS NULL, 'No history for ' || symbol, NULL) AS error
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM daily_bars)
LEFT JOIN figures USING (symbol)
