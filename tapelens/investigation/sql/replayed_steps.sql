-- uses: decision_calls
-- The steps of every run that has calls or a task, with the tools that were on offer.
WITH RECURSIVE walk AS (
    SELECT trace_id, -1 AS step, NULL::BIGINT AS call_id, '' AS tool, '' AS reason,
           ['get_price_history', 'get_sector_peers', 'get_sec_filings', 'get_options_data']
               AS offered
    FROM (SELECT trace_id FROM model_calls UNION SELECT trace_id FROM investigation_tasks)
    WHERE trace_id <> 'no-id'
    UNION ALL
    SELECT trace_id, step, call_id, judged[1], judged[2], unused
    FROM (
        SELECT *,
               CASE WHEN coalesce(reply, '') = '' THEN [unused[1], 'empty_response']
                    WHEN list_contains(unused, reply) THEN [reply, '']
                    WHEN concludes AND step >= 2 THEN NULL
                    WHEN concludes THEN [unused[1], 'early_conclude_at_step_' || step]
                    WHEN list_has_any(unused, named)
                        THEN [[t FOR t IN unused IF list_contains(named, t)][1], 'partial_match']
                    WHEN number <= len(unused) THEN [unused[number], 'numeric_choice']
                    ELSE [unused[1], 'no_match_fallback']
               END AS judged
        FROM (SELECT trace_id, step + 1 AS step, [t FOR t IN offered IF t <> tool] AS unused
              FROM walk WHERE step < 3)
        LEFT JOIN (SELECT * FROM decision_calls
                   QUALIFY call_id = max(call_id) OVER (PARTITION BY trace_id, step))
            USING (trace_id, step)
    )
    WHERE judged IS NOT NULL
)
SELECT *, if(reason = '', 'model_choice', 'override') AS rationale FROM walk WHERE step >= 0
