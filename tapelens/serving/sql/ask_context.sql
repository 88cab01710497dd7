-- uses: todays_reports
WITH chosen AS (
    SELECT symbol,
           row_number() OVER (ORDER BY list_position(['HIGH', 'MEDIUM'], severity) NULLS LAST,
                                       investigated_at DESC, anomaly_id) AS position,
           format(e'[{}] {} — {}\nType: {}\nHypothesis: {}\nEvidence: {}\nConclusion: {}',
                  replace(strftime(investigated_at, '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', ''),
                  symbol, coalesce(severity, 'None'), coalesce(anomaly_type, 'None'),
                  coalesce(hypothesis, 'None'), coalesce(evidence_summary, 'None'),
                  coalesce(conclusion, 'None')) AS block
    FROM todays_reports
    QUALIFY position <= 10
)
SELECT count(*)::INT AS based_on,
       coalesce(string_agg(symbol, ',' ORDER BY position), '') AS sources,
       coalesce(string_agg(block, e'\n\n' ORDER BY position), '') AS context
FROM chosen
