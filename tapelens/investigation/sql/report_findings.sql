SELECT *, CASE WHEN json_valid(findings_json) THEN findings_json::JSON END AS findings
FROM investigation_reports
