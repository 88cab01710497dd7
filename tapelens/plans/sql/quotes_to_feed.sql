-- uses: anomaly_feed, current_bars
-- given: snapshot = topic_end, current_bars = consume_quotes
SELECT anomaly_id, symbol, feed.sector, bar_time, anomaly_type, anomaly_score, severity_score,
       severity_label, investigated, is_new AS from_new_bar
FROM anomaly_feed AS feed JOIN current_bars USING (symbol, bar_time)
