WITH bars AS (
    SELECT *, coalesce(processed_at, bar_time)::DATE AS loaded_on
    FROM silver_bars
    WHERE volume > 0 AND bar_date IS NOT NULL AND bar_hour IS NOT NULL
)
SELECT load_date, symbol, bar_hour, count(*) AS sample_bars,
       round(sum(volume) * 100 / count(*)) / 100 AS avg_volume_20d,
       round(stddev_samp(volume), 2) AS stddev_volume_20d,
       min(volume) AS min_volume_20d, max(volume) AS max_volume_20d
FROM (SELECT DISTINCT loaded_on AS load_date FROM bars)
JOIN bars ON loaded_on <= load_date AND bar_date >= load_date - 20
GROUP BY load_date, symbol, bar_hour
HAVING count(*) >= 5
