-- uses: volume_anomalies, price_anomalies, snapshot
WITH flagged AS (
    SELECT symbol, sector, bar_time, 'volume_spike' AS anomaly_type,
           volume_zscore AS anomaly_score, anomaly_severity AS severity_label,
           json_object('volume_zscore', volume_zscore, 'volume_ratio', volume_ratio,
                       'current_volume', current_volume, 'avg_volume_20d', avg_volume_20d,
                       'close', close_price, 'price_change_pct', price_change_pct) AS context
    FROM volume_anomalies WHERE is_anomaly
    UNION ALL
    SELECT symbol, sector, bar_time, 'price_move', abs(price_change_5min_pct) AS score,
           CASE WHEN score > 5 THEN 'extreme' WHEN score > 3 THEN 'high' ELSE 'medium' END,
           json_object('price_change_5min_pct', price_change_5min_pct,
                       'price_change_1min_pct', price_change_1min_pct,
                       'current_price', current_price, 'move_direction', move_direction,
                       'volume', volume)
    FROM price_anomalies WHERE is_anomaly
),
named AS (
    SELECT md5(concat_ws('|', symbol, strftime(bar_time, '%Y-%m-%d %H:%M:%S+00'), anomaly_type))
               AS anomaly_id, *
    FROM flagged
)
SELECT anomaly_id, a.symbol, a.sector, bar_time, a.anomaly_type, a.anomaly_score,
       list_position(['medium', 'high', 'extreme'], severity_label) AS severity_score,
       severity_label, context::VARCHAR AS context,
       r.report_id IS NOT NULL AS investigated, r.investigated_at,
       (SELECT now FROM snapshot) AS detected_at
FROM named AS a LEFT JOIN investigation_reports AS r USING (anomaly_id)
