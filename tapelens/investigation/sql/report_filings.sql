-- uses: saved_reports, filings_evidence
SELECT DISTINCT anomaly_id, task_id, symbol, filing_id, form_type,
       list_position(split(if(form_type = '4', form4_ids, form8k_ids), ','), filing_id::VARCHAR)
           AS list_position,
       period_of_report AS filed_at, coalesce(entity_name, '') AS entity_name,
       coalesce(file_description, '') AS description
FROM saved_reports
JOIN filings_evidence USING (symbol)
JOIN filings USING (symbol)
WHERE contains(tool_path, 'get_sec_filings') AND list_position > 0
