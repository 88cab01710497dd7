-- uses: previous_feed, anomaly_feed
SELECT anomaly_id, symbol, bar_time, anomaly_type,
       CASE WHEN earlier.anomaly_id IS NULL THEN 'added'
            WHEN later.anomaly_id IS NULL THEN 'removed' ELSE 'rescored' END AS change_type,
       earlier.anomaly_score AS old_score, later.anomaly_score AS new_score,
       earlier.severity_score AS old_severity, later.severity_score AS new_severity
FROM previous_feed AS earlier
FULL JOIN anomaly_feed AS later USING (anomaly_id, symbol, bar_time, anomaly_type)
WHERE earlier.anomaly_score IS DISTINCT FROM later.anomaly_score
