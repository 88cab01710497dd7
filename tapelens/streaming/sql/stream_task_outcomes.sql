SELECT task_id, task.anomaly_id, dispatched_at, save_id IS NOT NULL AS answered, save_id, severity,
       epoch(investigated_at - dispatched_at) AS answer_seconds
FROM investigation_tasks AS task
LEFT JOIN report_saves AS save
    ON save.anomaly_id = task.anomaly_id
   AND investigated_at BETWEEN dispatched_at AND dispatched_at + INTERVAL 420 SECONDS
QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY investigated_at, save_id) = 1
