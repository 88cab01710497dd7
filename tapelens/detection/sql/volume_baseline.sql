-- uses: baseline_bars
SELECT symbol, bar_hour, count(*) AS sample_bars,
       round(sum(volume) * 100 / count(*)) / 100 AS avg_volume_20d,
       round(stddev_samp(volume), 2) AS stddev_volume_20d,
       min(volume) AS min_volume_20d, max(volume) AS max_volume_20d,
       max(bar_date) AS baseline_through
FROM baseline_bars
GROUP BY symbol, bar_hour
