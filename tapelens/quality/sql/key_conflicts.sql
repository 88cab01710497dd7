-- uses: minute_bars
WITH keys AS (
    SELECT 'bars' AS target, symbol || strftime(bar_time, '|%Y-%m-%d %H:%M:%S') AS key_text, held
    FROM (SELECT symbol, bar_time, true AS held FROM silver_bars
          UNION ALL
          SELECT symbol, bar_time, false FROM minute_bars)
    UNION ALL
    SELECT 'reports', anomaly_id, true FROM investigation_reports
    UNION ALL
    SELECT 'reports', anomaly_id, false FROM report_saves
)
SELECT target, key_text, count(*) FILTER (held) AS stored_rows,
       count(*) FILTER (NOT held) AS incoming_rows
FROM keys
GROUP BY ALL
HAVING count(*) > 1
