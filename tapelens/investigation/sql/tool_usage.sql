WITH steps AS (
    SELECT anomaly_id, anomaly_type, unnest(react_steps) AS s,
           generate_subscripts(react_steps, 1) AS position
    FROM investigation_reports
),
chained AS (
    SELECT anomaly_type, s, s.tool AS tool,
           lag(s.tool, 1, 'START') OVER (PARTITION BY anomaly_id ORDER BY position) AS previous_tool
    FROM steps
)
SELECT anomaly_type, previous_tool, tool, count(*) AS step_count,
       count(*) FILTER (s.rationale = 'override') AS override_count,
       count(*) FILTER (s.success = false) AS failed_count,
       avg(s.duration_ms) AS avg_duration_ms, max(s.duration_ms) AS max_duration_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY anomaly_type, previous_tool) AS choice_share
FROM chained
GROUP BY anomaly_type, previous_tool, tool
