-- uses: anomaly_feed
WITH RECURSIVE nodes AS (
    SELECT anomaly_id, symbol, bar_time, watchlist.sector
    FROM anomaly_feed LEFT JOIN watchlist USING (symbol)
),
links AS (
    SELECT a.anomaly_id, b.anomaly_id AS other
    FROM nodes AS a JOIN nodes AS b
        ON a.symbol = b.symbol AND abs(epoch(a.bar_time - b.bar_time)) <= 300
    UNION
    SELECT a.anomaly_id, b.anomaly_id FROM nodes AS a JOIN nodes AS b USING (sector, bar_time)
),
reach AS (
    SELECT anomaly_id, anomaly_id AS origin FROM links GROUP BY ALL HAVING anomaly_id = min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (anomaly_id)
)
SELECT anomaly_id, symbol, bar_time, incident_id,
       count(*) OVER incident AS incident_size,
       count(DISTINCT symbol) OVER incident AS incident_symbols,
       min(bar_time) OVER incident AS incident_start, max(bar_time) OVER incident AS incident_end
FROM nodes
JOIN (SELECT anomaly_id, min(origin) AS incident_id FROM reach GROUP BY ALL) USING (anomaly_id)
WINDOW incident AS (PARTITION BY incident_id)
