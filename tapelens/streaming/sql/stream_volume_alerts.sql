-- uses: stream_closed_bars, volume_baseline
SELECT bar.symbol, bar_time, volume, avg_volume_20d,
       round((volume * 100 - round(avg_volume_20d * 100)) * 100 / round(stddev_volume_20d * 100))
           / 100 AS volume_zscore,
       round(volume * 10000 / round(avg_volume_20d * 100)) / 100 AS volume_ratio,
       if(volume_zscore > 4, 'extreme', 'high') AS anomaly_severity
FROM stream_closed_bars AS bar
JOIN volume_baseline AS usual ON usual.symbol = bar.symbol AND bar_hour = hour(bar_time)
WHERE stddev_volume_20d > 0 AND volume_zscore > 2.5
