-- uses: anomaly_feed, volume_anomalies
SELECT anomaly_id, a.symbol, own.sector, a.bar_time, anomaly_type,
       count(peer.symbol) AS peers_checked,
       count(state.symbol) AS peers_with_data,
       count(*) FILTER (state.is_anomaly) AS anomalous_peers_count,
       anomalous_peers_count >= 2 AS is_sector_wide_event
FROM anomaly_feed AS a
JOIN watchlist AS own ON own.symbol = a.symbol
LEFT JOIN watchlist AS peer ON peer.sector = own.sector AND peer.symbol <> own.symbol
ASOF LEFT JOIN volume_anomalies AS state
    ON state.symbol = peer.symbol AND state.bar_time <= a.bar_time
GROUP BY anomaly_id, a.symbol, own.sector, a.bar_time, anomaly_type
