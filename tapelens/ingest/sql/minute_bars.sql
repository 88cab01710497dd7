-- uses: bronze_ingest
SELECT symbol, sector, bar_time, bar_time::DATE AS bar_date,
       hour(bar_time)::SMALLINT AS bar_hour, minute(bar_time)::SMALLINT AS bar_minute,
       round(arg_min(close_price, message_id), 4) AS open_price,
       round(max(close_price), 4) AS high_price,
       round(min(close_price), 4) AS low_price,
       round(arg_max(close_price, message_id), 4) AS close_price,
       coalesce(sum(volume), 0)::BIGINT AS volume,
       count(close_price)::INT AS tick_count,
       min(fetched_at) AS bar_start, max(fetched_at) AS bar_end
FROM (SELECT *, date_trunc('minute', fetched_at) AS bar_time FROM bronze_ingest)
WHERE sector IS NOT NULL
GROUP BY symbol, sector, bar_time
