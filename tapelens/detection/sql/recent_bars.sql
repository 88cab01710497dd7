-- uses: gold_bars, snapshot
SELECT * FROM gold_bars WHERE bar_time >= (SELECT now - INTERVAL 48 HOURS FROM snapshot)
