WITH failures AS (
    SELECT symbol IS NULL AS symbol_null, bar_time IS NULL AS bar_time_null,
           close_price IS NULL AS close_null, volume IS NULL AS volume_null,
           volume <= 0 AS volume_not_positive,
           open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
               AS price_not_positive,
           high_price < open_price OR high_price < close_price OR high_price < low_price
               OR low_price > open_price OR low_price > close_price AS price_order,
           bar_date IS DISTINCT FROM bar_time::DATE OR bar_hour IS DISTINCT FROM hour(bar_time)
               OR bar_minute IS DISTINCT FROM minute(bar_time) AS calendar,
           count(*) OVER (PARTITION BY symbol, bar_time) > 1 AS duplicate_key
    FROM silver_bars
)
SELECT check_name, (SELECT count(*) FROM silver_bars) AS rows_checked, rows_failed,
       rows_failed = 0 AS passed
FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*), false)) FROM failures)
      ON COLUMNS(*) INTO NAME check_name VALUE rows_failed)
