-- uses: report_findings
WITH rated AS (
    SELECT json_extract(findings, '$.sec_filings.total_filings') AS filed,
           json_extract(findings, '$.sector_peers.is_sector_wide_event')::VARCHAR AS wide,
           CASE WHEN json_type(filed) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND TRY_CAST(filed AS DOUBLE) > 0 OR wide = 'true' THEN 'HIGH'
                WHEN wide = 'false' THEN 'MEDIUM' ELSE 'LOW' END AS rule_severity,
           coalesce(severity, 'NONE') AS model_severity
    FROM report_findings
)
SELECT rule_severity, model_severity, count(*) AS report_count,
       rule_severity = model_severity AS agrees,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_severity) AS share_of_rule
FROM rated
GROUP BY rule_severity, model_severity
