-- uses: bronze_ingest
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, source_bar_time
                                 ORDER BY fetched_at DESC, message_id DESC) AS age
    FROM bronze_ingest
    WHERE source_bar_time IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol, source_bar_time::DATE AS source_date, count(*) AS quote_count,
       count(DISTINCT source_bar_time) AS source_bars, sum(volume)::BIGINT AS summed_volume,
       (sum(volume) FILTER (age = 1))::BIGINT AS single_volume,
       summed_volume / nullif(single_volume, 0) AS inflation
FROM ranked
GROUP BY symbol, source_date
