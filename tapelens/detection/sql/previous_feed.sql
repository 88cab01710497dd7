-- uses: anomaly_feed
-- given: snapshot = previous_snapshot, current_bars = previous_bars
SELECT * FROM anomaly_feed
