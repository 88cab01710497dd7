-- uses: evidence_triage, replayed_steps
SELECT task_id, step, anomaly_id, symbol, anomaly_type, e.severity_score, tool, rationale, offered,
       CASE tool WHEN 'get_price_history' THEN price_history
                 WHEN 'get_sector_peers' THEN sector_peers
                 WHEN 'get_sec_filings' THEN sec_filings
                 ELSE options_data END AS result,
       starts_with(result, 'ERROR: ') AS has_error
FROM investigation_tasks
JOIN evidence_triage AS e USING (anomaly_id)
JOIN replayed_steps USING (trace_id)
