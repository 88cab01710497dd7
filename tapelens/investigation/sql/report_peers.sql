-- uses: saved_reports, sector_peers_evidence, sector_anomalous_symbols
SELECT anomaly_id, task_id, symbol, sector, anomalous_peers_count, is_sector_wide_event,
       CASE WHEN peers_checked > 0 THEN coalesce((
           SELECT string_agg(peer.symbol, ',' ORDER BY peer.symbol)
           FROM sector_anomalous_symbols AS peer
           WHERE peer.sector = own.sector AND peer.symbol <> own.symbol), '') END AS anomalous_peers
FROM saved_reports
JOIN sector_peers_evidence AS own USING (symbol)
WHERE contains(tool_path, 'get_sector_peers')
