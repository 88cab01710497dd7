WITH versions AS (
    SELECT NULL AS save_id, * FROM investigation_reports
    UNION ALL BY NAME
    SELECT * FROM report_saves
    WHERE (severity IS NULL OR severity IN ('HIGH', 'MEDIUM', 'LOW'))
      AND (confidence IS NULL OR length(confidence) <= 10)
),
earliest AS (
    SELECT anomaly_id, report_id, symbol, sector, anomaly_type, anomaly_score, detected_at
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY save_id NULLS FIRST) = 1
),
latest AS (
    SELECT anomaly_id, investigated_at, severity, hypothesis, evidence_summary, conclusion,
           confidence, recommended_action, findings_json,
           to_json(react_steps)::VARCHAR AS react_steps, steps_taken, llm_time_seconds,
           total_time_seconds
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY save_id DESC NULLS LAST) = 1
)
SELECT * FROM earliest JOIN latest USING (anomaly_id)
