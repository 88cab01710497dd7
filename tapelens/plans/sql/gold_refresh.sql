-- uses: gold_bars, volume_baseline, volume_anomalies, price_anomalies, sector_summary, anomaly_feed
SELECT 'gold_bars' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       NULL::BIGINT AS flagged_count
FROM gold_bars
UNION ALL
SELECT 'volume_baseline', count(*), count(DISTINCT symbol), NULL FROM volume_baseline
UNION ALL
SELECT 'volume_anomalies', count(*), count(DISTINCT symbol), count(*) FILTER (is_anomaly)
FROM volume_anomalies
UNION ALL
SELECT 'price_anomalies', count(*), count(DISTINCT symbol), count(*) FILTER (is_anomaly)
FROM price_anomalies
UNION ALL
SELECT 'sector_summary', count(*), coalesce(sum(symbol_count), 0)::BIGINT, NULL FROM sector_summary
UNION ALL
SELECT 'anomaly_feed', count(*), count(DISTINCT symbol), count(*) FILTER (NOT investigated)
FROM anomaly_feed
