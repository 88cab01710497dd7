-- uses: anomaly_feed
SELECT (row_number() OVER (ORDER BY severity_score DESC, anomaly_score DESC, anomaly_id))::INT
           AS dispatch_rank,
       anomaly_id, symbol, anomaly_type, anomaly_score, severity_score, severity_label,
       ['low', 'medium', 'high'][severity_score] AS queue_name
FROM anomaly_feed
WHERE NOT investigated
QUALIFY dispatch_rank <= 20
