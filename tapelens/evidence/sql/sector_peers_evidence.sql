-- uses: latest_volume_state
SELECT known.symbol, coalesce(any_value(own.sector), 'Unknown') AS sector,
       count(peer.symbol) AS peers_checked,
       count(state.symbol) AS peers_with_data,
       count(*) FILTER (state.is_anomaly) AS anomalous_peers_count,
       if(peers_checked > 0, anomalous_peers_count >= 2, NULL) AS is_sector_wide_event,
       CASE WHEN is_sector_wide_event THEN 'SECTOR-WIDE: multiple peers anomalous'
            WHEN peers_checked > 0 THEN 'ISOLATED: peers appear normal' END AS assessment,
       if(peers_checked = 0, 'No peers found for ' || known.symbol, NULL) AS error
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM silver_bars) AS known
LEFT JOIN watchlist AS own ON own.symbol = known.symbol
LEFT JOIN watchlist AS peer ON peer.sector = own.sector AND peer.symbol <> own.symbol
LEFT JOIN latest_volume_state AS state ON state.symbol = peer.symbol
GROUP BY known.symbol
