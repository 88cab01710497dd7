SELECT date_trunc('minute', dispatched_at) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTES AS window_end,
       CASE severity_score WHEN 3 THEN 'extreme' WHEN 2 THEN 'high' ELSE 'medium' END
           AS severity_label,
       count(*) AS task_count, count(*) / 5 AS tasks_per_minute
FROM (SELECT *, unnest(range(5)) AS back FROM investigation_tasks)
GROUP BY window_start, severity_label
