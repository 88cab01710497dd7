-- uses: anomaly_feed
SELECT investigated,
       (row_number() OVER (PARTITION BY investigated
                           ORDER BY severity_score DESC, anomaly_score DESC, anomaly_id))::INT
           AS list_rank,
       anomaly_id, symbol, sector, anomaly_type, anomaly_score, severity_score, severity_label,
       context, detected_at, investigated_at
FROM anomaly_feed
QUALIFY list_rank <= 20
