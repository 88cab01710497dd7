-- uses: report_findings
WITH named AS (
    SELECT *, unnest(['price_history', 'sector_peers', 'sec_filings', 'options_data']) AS name
    FROM report_findings
),
lines AS (
    SELECT anomaly_id, name, json_exists(findings, name) AS present,
           list_position([s.tool FOR s IN react_steps], 'get_' || name) AS position,
           json_extract(findings, name) AS finding,
           CASE WHEN json_type(finding, 'error') = 'VARCHAR'
                    THEN '- ' || name || ': ERROR — ' || (finding ->> 'error')[:60]
                WHEN json_type(finding, 'assessment') = 'VARCHAR'
                    THEN '- ' || name || ': ' || nullif(finding ->> 'assessment', '')[:100]
           END AS line
    FROM named
)
SELECT anomaly_id, count(line)::INT AS line_count,
       coalesce(string_agg(line, chr(10) ORDER BY position NULLS LAST, name),
                if(bool_or(present), 'No meaningful findings yet.', 'No evidence collected yet.'))
           AS digest
FROM lines
GROUP BY anomaly_id
