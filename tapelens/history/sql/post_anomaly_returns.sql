-- uses: anomaly_backfill
WITH probes AS (
    SELECT symbol, bar_time, anomaly_type, unnest([5, 15, 60]) AS horizon_minutes, severity_score,
           close_price
    FROM anomaly_backfill JOIN silver_bars USING (symbol, bar_time)
)
SELECT probes.* EXCLUDE (close_price), later.bar_time AS later_bar_time,
       if(probes.close_price > 0,
          (later.close_price - probes.close_price) / probes.close_price * 100, NULL) AS return_pct
FROM probes
ASOF LEFT JOIN (SELECT * FROM silver_bars WHERE volume > 0 AND close_price > 0) AS later
    ON later.symbol = probes.symbol AND later.bar_time::DATE = probes.bar_time::DATE
   AND later.bar_time >= probes.bar_time + to_minutes(horizon_minutes)
