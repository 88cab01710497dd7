-- uses: minute_bars, consume_quotes
SELECT symbol, built.sector, bar_time, built.open_price, built.high_price, built.low_price,
       built.close_price, built.volume, built.tick_count,
       CASE WHEN built.close_price IS NULL THEN 'no_close'
            WHEN greatest(abs(built.high_price), abs(built.low_price)) >= 1e8 THEN 'price_too_large'
            WHEN kept.is_new AND kept.sector <> built.sector THEN 'sector_conflict' END AS reason
FROM minute_bars AS built
LEFT JOIN consume_quotes AS kept USING (symbol, bar_time)
WHERE reason IS NOT NULL
