SELECT report_date, count(anomaly_id) AS total_reports,
       count(*) FILTER (severity = 'HIGH') AS high_count,
       count(*) FILTER (severity = 'MEDIUM') AS medium_count,
       count(*) FILTER (severity = 'LOW') AS low_count,
       total_reports - high_count - medium_count - low_count AS unrated_count,
       round(sum(total_time_seconds) * 100 / count(total_time_seconds)) / 100
           AS avg_investigation_seconds,
       round(sum(llm_time_seconds) * 100 / count(llm_time_seconds)) / 100 AS avg_llm_seconds
FROM (SELECT *, investigated_at::DATE AS report_date FROM investigation_reports)
FULL JOIN (SELECT DATE '2025-03-13' AS report_date) USING (report_date)
GROUP BY report_date
