-- uses: decision_calls
SELECT call_id, trace_id, step, judged[1] AS action, judged[2] AS reason
FROM (
    SELECT *,
           CASE WHEN reply = '' THEN [tools[1], 'empty_response']
                WHEN list_contains(tools, reply) THEN [reply, '']
                WHEN concludes AND step >= 2 THEN ['CONCLUDE', '']
                WHEN concludes THEN [tools[1], 'early_conclude_at_step_' || step]
                WHEN len(named) > 0 THEN [named[1], 'partial_match']
                WHEN number <= 4 THEN [tools[number], 'numeric_choice']
                ELSE [tools[1], 'no_match_fallback']
           END AS judged
    FROM decision_calls
)
