WITH replies AS (
    SELECT call_id, trace_id, error_message,
           array_to_string([line FOR line IN string_split(response, chr(10))
                            IF NOT regexp_matches(line, '^\s*```')], chr(10)) AS body
    FROM model_calls
    WHERE NOT starts_with(call_type, 'decide-step')
),
documents AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
                   THEN body::JSON END AS doc,
           CASE WHEN error_message <> 'json_parse_failed' THEN error_message
                WHEN doc IS NULL THEN 'JSON parse failed' END AS failure
    FROM replies
),
verdicts AS (
    SELECT *,
           if(failure IS NULL,
              [CASE WHEN NOT json_exists(doc, f[1]) THEN f[2]
                    WHEN json_type(doc, f[1]) = 'VARCHAR' THEN doc ->> f[1] END
               FOR f IN [['severity', 'MEDIUM'], ['hypothesis', ''], ['evidence_summary', ''],
                         ['conclusion', ''], ['confidence', 'LOW'],
                         ['recommended_action', 'MONITOR']]],
              ['MEDIUM', 'LLM unavailable: ' || failure[:80],
               'Investigation incomplete — LLM error', 'Manual review required', 'LOW',
               'INVESTIGATE_FURTHER']) AS fields
    FROM documents
)
SELECT call_id, trace_id, failure IS NULL AS parsed, fields[1] AS severity,
       fields[2] AS hypothesis, fields[3] AS evidence_summary, fields[4] AS conclusion,
       fields[5] AS confidence, fields[6] AS recommended_action
FROM verdicts
