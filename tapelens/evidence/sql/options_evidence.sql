WITH nearest AS (
    SELECT symbol, expiry,
           coalesce(sum(volume) FILTER (side = 'call'), 0)::BIGINT AS call_volume,
           coalesce(sum(volume) FILTER (side = 'put'), 0)::BIGINT AS put_volume,
           round(put_volume * 1000 / greatest(call_volume, 1))::BIGINT * 0.001 AS ratio,
           round(100 * avg(implied_volatility)
                       FILTER (side = 'call' AND NOT isnan(implied_volatility)), 2) AS avg_iv_pct
    FROM (SELECT * FROM option_contracts QUALIFY expiry = min(expiry) OVER (PARTITION BY symbol))
    GROUP BY symbol, expiry
)
SELECT symbol, expiry, call_volume, put_volume, ratio::DOUBLE AS put_call_ratio, avg_iv_pct,
       CASE WHEN ratio > 1.2 THEN 'ELEVATED puts (' || round(ratio, 2) || ') — bearish sentiment'
            WHEN ratio > 0.3 THEN 'NORMAL put/call (' || round(ratio, 2) || ')'
            ELSE 'ELEVATED calls (' || round(ratio, 2) || ') — bullish sentiment'
       END AS assessment,
       if(expiry IS NULL, 'No options data available', NULL) AS error
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM option_contracts)
LEFT JOIN nearest USING (symbol)
