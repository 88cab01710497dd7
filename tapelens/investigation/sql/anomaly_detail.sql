-- uses: anomaly_feed
SELECT task_id, anomaly_id, feed.anomaly_id IS NOT NULL AS found, symbol, sector, bar_time,
       anomaly_type, anomaly_score, feed.severity_score, severity_label, context
FROM investigation_tasks LEFT JOIN anomaly_feed AS feed USING (anomaly_id)
