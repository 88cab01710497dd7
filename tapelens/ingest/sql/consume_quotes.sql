-- uses: minute_bars
-- An added bar's processed_at is the time of writing, which is left null here.
SELECT *, false AS is_new FROM silver_bars
UNION ALL BY NAME
SELECT built.* REPLACE (
           open_price::DECIMAL(12, 4) AS open_price, high_price::DECIMAL(12, 4) AS high_price,
           low_price::DECIMAL(12, 4) AS low_price, close_price::DECIMAL(12, 4) AS close_price),
       true AS is_new
FROM minute_bars AS built
ANTI JOIN silver_bars USING (symbol, bar_time)
WHERE abs(high_price) < 1e8 AND abs(low_price) < 1e8
QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY sector) = 1
