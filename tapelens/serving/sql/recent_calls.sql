SELECT (row_number() OVER (ORDER BY called_at DESC, call_id DESC))::INT AS list_rank,
       call_id, called_at, symbol, call_type, input_tokens, output_tokens, latency_ms, success
FROM model_calls
QUALIFY list_rank <= 20
