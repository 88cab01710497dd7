-- uses: anomaly_feed
WITH staged AS (
    SELECT anomaly_type, feed.severity_score, bar_time, detected_at, count(task_id) AS tasks,
           CASE WHEN investigated THEN 'reported' WHEN count(trace_id) > 0 THEN 'started'
                WHEN tasks > 0 THEN 'queued' ELSE 'waiting' END AS stage
    FROM anomaly_feed AS feed LEFT JOIN investigation_tasks USING (anomaly_id)
    GROUP BY anomaly_id, anomaly_type, feed.severity_score, bar_time, detected_at, investigated
)
SELECT anomaly_type, severity_score, stage, count(*) AS anomaly_count,
       sum(tasks)::BIGINT AS task_count, sum(greatest(tasks - 1, 0))::BIGINT AS repeat_tasks,
       min(bar_time) AS oldest_bar_time, avg(epoch(detected_at - bar_time) / 60) AS avg_age_minutes
FROM staged
GROUP BY ALL
