-- uses: anomaly_feed
SELECT (row_number() OVER (ORDER BY severity_score DESC, anomaly_score DESC, anomaly_id))::INT
           AS list_rank,
       anomaly_id, symbol, anomaly_type, severity_label,
       round(anomaly_score::DECIMAL(20, 3), 2)::DOUBLE AS score, investigated
FROM anomaly_feed
QUALIFY list_rank <= 15
