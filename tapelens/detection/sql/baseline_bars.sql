-- uses: gold_bars, snapshot
SELECT * FROM gold_bars
WHERE bar_date >= (SELECT now::DATE - 20 FROM snapshot)
QUALIFY count(*) OVER (PARTITION BY symbol, bar_hour) >= 5
