-- uses: anomaly_backfill
WITH marked AS (
    SELECT *, bar_time > lag(bar_time) OVER (PARTITION BY symbol ORDER BY bar_time)
                         + INTERVAL 5 MINUTES AS after_calm
    FROM anomaly_backfill
),
numbered AS (
    SELECT *, count(*) FILTER (after_calm) OVER (PARTITION BY symbol ORDER BY bar_time) AS episode
    FROM marked
)
SELECT symbol, min(bar_time) AS episode_start, max(bar_time) AS episode_end,
       count(*) FILTER (anomaly_type = 'volume_spike') AS volume_spikes,
       count(*) FILTER (anomaly_type = 'price_move') AS price_moves,
       count(DISTINCT anomaly_type) = 2 AS has_both,
       first(anomaly_id ORDER BY severity_score DESC, anomaly_score DESC, anomaly_id)
           AS peak_anomaly_id,
       max(severity_score) AS peak_severity
FROM numbered
GROUP BY symbol, episode
