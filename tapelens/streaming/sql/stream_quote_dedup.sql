-- uses: bronze_ingest
SELECT symbol, fetched_at, message_id, received_at, sector, close_price, volume
FROM bronze_ingest
QUALIFY message_id = min(message_id) OVER (PARTITION BY symbol, fetched_at)
