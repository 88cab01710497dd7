-- uses: todays_reports
SELECT severity, count(*) AS report_count FROM todays_reports GROUP BY severity
