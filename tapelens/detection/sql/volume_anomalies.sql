-- uses: recent_bars, volume_baseline
SELECT symbol, sector, bar_time, bar_date, bar_hour, volume AS current_volume, close_price,
       price_change_pct, avg_volume_20d, stddev_volume_20d,
       CASE WHEN stddev_volume_20d > 0
            THEN round((volume * 100 - round(avg_volume_20d * 100)) * 100
                       / round(stddev_volume_20d * 100)) / 100
            ELSE 0 END AS volume_zscore,
       CASE WHEN avg_volume_20d > 0 THEN round(volume * 10000 / round(avg_volume_20d * 100)) / 100
            ELSE 1 END AS volume_ratio,
       volume_zscore > 2.5 AS is_anomaly,
       CASE WHEN volume_zscore > 4 THEN 'extreme' WHEN volume_zscore > 2.5 THEN 'high'
            ELSE 'normal' END AS anomaly_severity
FROM recent_bars LEFT JOIN volume_baseline USING (symbol, bar_hour)
