WITH bars AS (
    SELECT symbol, watchlist.sector, bar_time, close_price
    FROM silver_bars JOIN watchlist USING (symbol)
    WHERE volume > 0 AND close_price > 0
),
moves AS (
    SELECT bar.symbol, bar.sector, bar.bar_time, bar.close_price / earlier.close_price - 1 AS move
    FROM bars AS bar JOIN bars AS earlier
        ON earlier.symbol = bar.symbol AND earlier.bar_time = bar.bar_time - INTERVAL 1 MINUTE
),
observed AS (
    SELECT own.symbol, sector, own.move AS y, avg(peer.move) AS x
    FROM moves AS own JOIN moves AS peer USING (sector, bar_time)
    WHERE peer.symbol <> own.symbol
    GROUP BY own.symbol, sector, bar_time, own.move
)
SELECT symbol, sector, count(*) AS observations,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM observed
GROUP BY symbol, sector
HAVING count(*) >= 30
