-- uses: investigate_anomalies
SELECT anomaly_id, task_id, symbol, tool_path FROM investigate_anomalies
WHERE accepted
QUALIFY task_id = max(task_id) OVER (PARTITION BY anomaly_id)
