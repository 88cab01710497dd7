-- uses: anomaly_backfill
SELECT listed.sector, bar_time, anomaly_type, count(*) AS flagged_symbols, sector_symbols,
       count(*) / sector_symbols AS breadth, max(anomaly_score) AS max_score,
       first(symbol ORDER BY anomaly_score DESC, symbol) AS lead_symbol
FROM anomaly_backfill
JOIN (SELECT *, count(*) OVER (PARTITION BY sector) AS sector_symbols FROM watchlist) AS listed
    USING (symbol)
GROUP BY listed.sector, bar_time, anomaly_type, sector_symbols
HAVING count(*) >= 3
