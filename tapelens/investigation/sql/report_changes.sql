WITH versions AS (
    SELECT save_id, anomaly_id, report_id,
           struct_pack(investigated_at, severity, hypothesis, evidence_summary, conclusion,
                       confidence, recommended_action, findings_json, react_steps, steps_taken,
                       llm_time_seconds, total_time_seconds) AS verdict,
           save_id IS NOT NULL
               AND (severity NOT IN ('HIGH', 'MEDIUM', 'LOW') OR length(confidence) > 10) IS TRUE
               AS refused,
           row_number() OVER (PARTITION BY anomaly_id ORDER BY save_id NULLS FIRST) AS step
    FROM (SELECT NULL::BIGINT AS save_id, * FROM investigation_reports
          UNION ALL BY NAME
          SELECT * FROM report_saves)
),
states AS (
    SELECT anomaly_id, step, verdict,
           first(report_id) OVER (PARTITION BY anomaly_id ORDER BY step) AS report_id
    FROM versions
    WHERE NOT refused
),
judged AS (
    SELECT save_id, save.anomaly_id,
           CASE WHEN refused THEN 'refused'
                WHEN was.step IS NULL THEN 'inserted'
                WHEN was.verdict IS NOT DISTINCT FROM now.verdict THEN 'unchanged'
                ELSE 'updated' END AS outcome,
           now.report_id,
           was.verdict.severity AS old_severity, now.verdict.severity AS new_severity,
           was.verdict.recommended_action AS old_recommended_action,
           now.verdict.recommended_action AS new_recommended_action,
           was.verdict.investigated_at AS old_investigated_at,
           now.verdict.investigated_at AS new_investigated_at
    FROM versions AS save
    ASOF LEFT JOIN states AS was ON was.anomaly_id = save.anomaly_id AND save.step > was.step
    ASOF LEFT JOIN states AS now ON now.anomaly_id = save.anomaly_id AND save.step >= now.step
    WHERE save_id IS NOT NULL
)
SELECT *,
       count(*) FILTER (outcome = 'updated') OVER (PARTITION BY anomaly_id ORDER BY save_id)
           AS update_count
FROM judged
