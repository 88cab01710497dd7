SELECT severity_filter,
       (row_number() OVER (PARTITION BY severity_filter
                           ORDER BY investigated_at DESC, anomaly_id))::INT AS list_rank,
       anomaly_id, report_id, symbol, sector, anomaly_type, severity, hypothesis, evidence_summary,
       conclusion, confidence, recommended_action, investigated_at, total_time_seconds,
       steps_taken, to_json(react_steps)::VARCHAR AS react_steps
FROM (
    SELECT 'ALL' AS severity_filter, * FROM investigation_reports
    UNION ALL
    SELECT severity, * FROM investigation_reports WHERE severity IN ('HIGH', 'MEDIUM', 'LOW')
)
QUALIFY list_rank <= 20
