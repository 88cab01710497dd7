-- uses: anomaly_feed, price_history_evidence, sector_peers_evidence
-- uses: filings_evidence, options_evidence
SELECT anomaly_id, symbol, anomaly_type, severity_score,
       coalesce(prices.assessment, 'ERROR: No history for ' || symbol) AS price_history,
       coalesce(peers.assessment, 'ERROR: No peers found for ' || symbol) AS sector_peers,
       coalesce(filed.assessment, 'No recent filings found') AS sec_filings,
       coalesce(chains.assessment, 'ERROR: No options data available') AS options_data,
       trend_pct, anomalous_peers_count, coalesce(total_filings, 0) AS total_filings,
       put_call_ratio,
       CASE WHEN filed.total_filings > 0 OR is_sector_wide_event THEN 'HIGH'
            WHEN peers_checked > 0 THEN 'MEDIUM' ELSE 'LOW' END AS triage_severity
FROM anomaly_feed
LEFT JOIN price_history_evidence AS prices USING (symbol)
LEFT JOIN sector_peers_evidence AS peers USING (symbol)
LEFT JOIN filings_evidence AS filed USING (symbol)
LEFT JOIN options_evidence AS chains USING (symbol)
