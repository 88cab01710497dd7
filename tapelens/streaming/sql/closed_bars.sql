-- uses: timely_quotes
WITH counted AS (
    SELECT * FROM timely_quotes
    QUALIFY message_id = min(message_id) OVER (PARTITION BY symbol, fetched_at)
)
SELECT symbol, bar_time, min(sector) AS sector,
       round(arg_min(close_price, message_id), 4) AS open_price,
       round(max(close_price), 4) AS high_price, round(min(close_price), 4) AS low_price,
       round(arg_max(close_price, message_id), 4) AS close_price,
       coalesce(sum(volume), 0)::BIGINT AS volume, count(close_price)::INT AS tick_count,
       max(received_at) AS last_received_at
FROM counted
GROUP BY symbol, bar_time
HAVING tick_count > 0
