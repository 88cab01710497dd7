-- uses: bronze_ingest
SELECT message_id, received_at, symbol, sector, date_trunc('minute', fetched_at) AS bar_time,
       fetched_at, close_price, volume,
       (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS delay_seconds
FROM bronze_ingest
WHERE sector IS NOT NULL AND received_at >= bar_time + INTERVAL 2 MINUTES
