-- uses: bronze_ingest
SELECT symbol, message_id, fetched_at, sector, close_price, volume, market_price,
       count(*) OVER (PARTITION BY symbol) AS quote_count,
       fetched_at <= max(fetched_at) OVER () - INTERVAL 5 MINUTES AS is_stale
FROM bronze_ingest
WHERE close_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, message_id DESC) = 1
