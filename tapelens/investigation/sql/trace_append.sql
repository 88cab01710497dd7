SELECT call_id, called_at, called_at::DATE AS call_date,
       if(trace_id <> '', trace_id, 'no-id') AS trace_id, symbol, call_type, model_name,
       prompt[:4000] AS prompt, response[:2000] AS response,
       coalesce(input_tokens, 0) AS input_tokens, coalesce(output_tokens, 0) AS output_tokens,
       latency_ms, success, error_message[:200] AS error_message
FROM model_calls
