-- uses: volume_anomalies
SELECT symbol, bar_time, volume_zscore, is_anomaly, anomaly_severity, close_price, price_change_pct
FROM volume_anomalies
QUALIFY bar_time = max(bar_time) OVER (PARTITION BY symbol)
