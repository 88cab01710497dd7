WITH reports AS (
    SELECT 'investigation_reports' AS table_name, * FROM investigation_reports
    UNION ALL BY NAME
    SELECT 'report_saves' AS table_name, * FROM report_saves
)
SELECT table_name, field_name, bad_value, count(*) AS row_count,
       count(DISTINCT anomaly_id) AS anomaly_count,
       min(investigated_at) AS first_seen, max(investigated_at) AS last_seen
FROM (UNPIVOT reports ON severity, confidence, recommended_action
      INTO NAME field_name VALUE bad_value)
WHERE NOT if(field_name = 'recommended_action',
             bad_value IN ('MONITOR', 'INVESTIGATE_FURTHER', 'ESCALATE', 'NO_ACTION'),
             bad_value IN ('HIGH', 'MEDIUM', 'LOW'))
GROUP BY ALL
