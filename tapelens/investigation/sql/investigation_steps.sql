-- uses: task_steps
SELECT task_id, step, anomaly_id, symbol, tool, rationale,
       if(has_error, result[:87], result[:120]) AS result_summary, has_error
FROM task_steps
