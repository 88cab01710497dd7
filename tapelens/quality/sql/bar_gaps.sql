SELECT symbol, bar_time AS gap_start, lead(bar_time) OVER bars AS gap_end,
       (floor(epoch(gap_end - gap_start) / 60) - 1)::INT AS missing_minutes,
       if(close_price > 0, (lead(close_price) OVER bars - close_price) / close_price * 100, NULL)
           AS change_pct
FROM silver_bars
WINDOW bars AS (PARTITION BY symbol ORDER BY bar_time)
QUALIFY gap_end::DATE = gap_start::DATE AND gap_end > gap_start + INTERVAL 5 MINUTES
