-- uses: completed_polls
WITH priced AS (
    SELECT *,
           [round(TRY_CAST(price::VARCHAR AS DECIMAL(38, 20)), 4)::DOUBLE
            FOR price IN [last_bar.open_price, last_bar.high_price, last_bar.low_price,
                          last_bar.close_price, nullif(last_price, 0)]] AS prices
    FROM completed_polls
    WHERE last_bar IS NOT NULL
),
quotes AS (
    SELECT poll_id, symbol, coalesce(sector, 'Unknown') AS sector, prices[1] AS open_price,
           prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
           last_bar.volume AS volume, prices[5] AS market_price, avg_volume_3m AS market_volume,
           last_bar.bar_time AS bar_time, fetched_at
    FROM priced LEFT JOIN watchlist USING (symbol)
)
SELECT *,
       json_object(
           'symbol', symbol, 'sector', sector, 'open', open_price, 'high', high_price,
           'low', low_price, 'close', close_price, 'volume', volume,
           'market_price', market_price, 'market_volume', market_volume,
           'bar_time', replace(strftime(bar_time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''),
           'fetched_at', replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''),
           'source', 'quote-service')::VARCHAR AS payload
FROM quotes
