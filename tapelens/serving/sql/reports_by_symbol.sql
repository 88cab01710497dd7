SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY investigated_at DESC, anomaly_id))::INT
           AS list_rank,
       anomaly_id, report_id, anomaly_type, severity, hypothesis, evidence_summary, conclusion,
       confidence, recommended_action, investigated_at, steps_taken,
       to_json(react_steps)::VARCHAR AS react_steps
FROM investigation_reports
QUALIFY list_rank <= 10
