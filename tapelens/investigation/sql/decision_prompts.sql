-- uses: task_steps
WITH parts AS (
    SELECT *,
           string_agg('- ' || tool[5:] || ': '
                      || if(has_error, 'ERROR — ' || result[8:67], result[:100]), chr(10))
               OVER (PARTITION BY task_id ORDER BY step
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS evidence,
           if(step >= 2, list_append(offered, 'CONCLUDE'), offered) AS choices
    FROM task_steps
)
SELECT task_id, step,
       concat_ws(chr(10),
           'SITUATION:',
           format('Symbol: {} | Anomaly: {} | Severity: {}/3',
                  symbol, anomaly_type, severity_score),
           '',
           'EVIDENCE SO FAR:',
           coalesce(evidence, 'No evidence collected yet.'),
           '',
           'TOOLS AVAILABLE:',
           array_to_string([n || '. ' || choice FOR choice, n IN choices], chr(10)),
           '',
           'Reply with ONLY the tool name or CONCLUDE. No other text.') AS prompt
FROM parts
