SELECT trace_id, task_id, count(*) AS call_count,
       count(*) FILTER (call_type LIKE 'decide-step%') AS decision_calls,
       count(*) FILTER (call_type NOT LIKE 'decide-step%') AS synthesis_calls,
       count(*) FILTER (success = false) AS failed_calls,
       coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
       coalesce(sum(latency_ms), 0)::BIGINT AS model_ms,
       min(called_at) AS first_call_at, max(called_at) AS last_call_at,
       epoch(min(called_at) - dispatched_at) AS wait_seconds
FROM model_calls
LEFT JOIN (SELECT * FROM investigation_tasks
           QUALIFY task_id = min(task_id) OVER (PARTITION BY trace_id)) USING (trace_id)
WHERE trace_id <> 'no-id'
GROUP BY trace_id, task_id, dispatched_at
