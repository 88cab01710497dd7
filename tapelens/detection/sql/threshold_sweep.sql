-- uses: volume_anomalies, price_anomalies
WITH candidates AS (
    SELECT 'volume_spike' AS anomaly_type, unnest([1.5, 2, 2.5, 3, 4])::DECIMAL(3, 1) AS threshold
    UNION ALL
    SELECT 'price_move', unnest([1, 2, 3, 5])::DECIMAL(3, 1)
),
tested AS (
    SELECT 'volume_spike' AS anomaly_type, symbol, volume_zscore AS measure FROM volume_anomalies
    UNION ALL
    SELECT 'price_move', symbol,
           if(close_5min_ago > 0, (abs(current_price - close_5min_ago) * 10000)::BIGINT * 100
                                  / (close_5min_ago * 10000)::BIGINT, 0)
    FROM price_anomalies
)
SELECT anomaly_type, threshold, count(symbol) AS bars_tested,
       count(*) FILTER (measure > threshold) AS bars_flagged,
       count(DISTINCT symbol) FILTER (measure > threshold) AS symbols_flagged,
       100 * bars_flagged / nullif(bars_tested, 0) AS flagged_pct
FROM candidates LEFT JOIN tested USING (anomaly_type)
GROUP BY anomaly_type, threshold
