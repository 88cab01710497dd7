-- uses: replayed_steps
SELECT * EXCLUDE (offered) FROM replayed_steps SEMI JOIN model_calls USING (trace_id)
