-- uses: anomaly_feed, todays_reports
SELECT epoch_ms(max(bar_time)) AS last_quote_ms,
       count(*) FILTER (bar_time > TIMESTAMPTZ '2025-03-13 16:55:00+00') AS bars_last_5_min,
       (SELECT count(*) FROM todays_reports) AS investigations_today,
       (SELECT count(*) FROM anomaly_feed WHERE NOT investigated) AS pending_anomalies
FROM silver_bars
