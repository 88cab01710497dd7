-- uses: decision_replay, report_parse
SELECT model_name, count(*) AS call_count, count(tool) AS tool_steps,
       100 * count(*) FILTER (rationale = 'override') / nullif(tool_steps, 0) AS override_pct,
       count(parsed) AS synthesis_calls,
       100 * count(*) FILTER (parsed) / nullif(synthesis_calls, 0) AS parsed_pct,
       avg(latency_ms) FILTER (success) AS avg_latency_ms,
       coalesce(override_pct > 50, false) AS struggling
FROM model_calls
LEFT JOIN decision_replay USING (call_id)
LEFT JOIN report_parse USING (call_id)
GROUP BY model_name
