-- uses: latest_volume_state
SELECT sector, symbol, bar_time, volume_zscore, anomaly_severity
FROM watchlist JOIN latest_volume_state USING (symbol)
WHERE is_anomaly
