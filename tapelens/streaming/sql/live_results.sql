-- uses: closed_bars, stream_price_moves, stream_volume_alerts
SELECT bar.*, price_change_5min_pct, severity_label AS price_severity, volume_zscore,
       anomaly_severity AS volume_severity
FROM closed_bars AS bar
LEFT JOIN stream_price_moves USING (symbol, bar_time)
LEFT JOIN stream_volume_alerts USING (symbol, bar_time)
