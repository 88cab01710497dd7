-- uses: task_steps, anomaly_feed, report_parse
-- Of findings_json, only the members' names are stated here.
WITH chains AS (
    SELECT task_id, string_agg(tool, ',' ORDER BY step) AS tool_path, count(*)::INT AS steps_taken,
           json_group_object(tool[5:], NULL)::VARCHAR AS findings_json
    FROM task_steps
    GROUP BY task_id
),
verdicts AS (
    SELECT * FROM (
        SELECT * FROM report_parse
        UNION ALL
        SELECT NULL, trace_id, false, 'MEDIUM', 'LLM unavailable: no response',
               'Investigation incomplete — LLM error', 'Manual review required', 'LOW',
               'INVESTIGATE_FURTHER'
        FROM investigation_tasks
    )
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY call_id DESC NULLS LAST) = 1
)
SELECT task_id, anomaly_id, 'inv_' || trace_id[:8] AS report_id, symbol, sector, anomaly_type,
       anomaly_score, tool_path, steps_taken, severity, hypothesis, evidence_summary, conclusion,
       confidence, recommended_action, findings_json,
       coalesce(severity IN ('HIGH', 'MEDIUM', 'LOW'), true)
           AND coalesce(length(confidence) <= 10, true) AS accepted
FROM investigation_tasks
JOIN chains USING (task_id)
JOIN anomaly_feed USING (anomaly_id)
JOIN verdicts USING (trace_id)
