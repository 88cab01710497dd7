-- uses: anomaly_feed
SELECT anomaly_id, symbol, bar_time, anomaly_type, severity_score,
       investigated OR saved_at IS NOT NULL AS investigated,
       coalesce(saved_at, investigated_at) AS investigated_at,
       saved_at IS NOT NULL AS marked
FROM anomaly_feed
LEFT JOIN (SELECT anomaly_id, arg_max(investigated_at, save_id) AS saved_at
           FROM report_saves GROUP BY anomaly_id) USING (anomaly_id)
