SELECT (row_number() OVER (ORDER BY investigated_at DESC, anomaly_id))::INT AS list_rank,
       anomaly_id, investigated_at, symbol, anomaly_type, severity, steps_taken,
       hypothesis[:80] AS hypothesis, confidence, recommended_action[:60] AS recommended_action
FROM investigation_reports
QUALIFY list_rank <= 20
