-- uses: gold_bars, previous_snapshot, volume_baseline, volume_anomalies, price_anomalies
-- All scores come from a full rebuild.
WITH hours AS (
    SELECT symbol, bar_hour, min(bar_time) AS changed_since
    FROM gold_bars
    WHERE bar_time >= (SELECT now FROM previous_snapshot)
    GROUP BY symbol, bar_hour
),
volumes AS (
    SELECT symbol, bar_hour, count(*) AS bars, count(*) FILTER (is_anomaly) AS spikes
    FROM volume_anomalies
    GROUP BY symbol, bar_hour
),
prices AS (
    SELECT symbol, bar_hour, count(*) FILTER (is_anomaly) AS moves
    FROM price_anomalies
    GROUP BY symbol, bar_hour
)
SELECT h.*, avg_volume_20d, stddev_volume_20d, coalesce(bars, 0) AS scored_bars,
       coalesce(spikes, 0) AS volume_spikes, coalesce(moves, 0) AS price_moves
FROM hours AS h
LEFT JOIN volume_baseline AS b ON b.symbol = h.symbol AND b.bar_hour IS NOT DISTINCT FROM h.bar_hour
LEFT JOIN volumes AS v ON v.symbol = h.symbol AND v.bar_hour IS NOT DISTINCT FROM h.bar_hour
LEFT JOIN prices AS p ON p.symbol = h.symbol AND p.bar_hour IS NOT DISTINCT FROM h.bar_hour
