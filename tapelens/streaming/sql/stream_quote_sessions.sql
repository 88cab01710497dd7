-- uses: bronze_ingest
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY symbol ORDER BY received_at)
                            + INTERVAL 5 MINUTES AS after_silence
    FROM bronze_ingest
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY symbol ORDER BY received_at)
                  AS spell
    FROM marked
)
SELECT symbol, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS quote_count, max(epoch(received_at - fetched_at)) AS max_delay_seconds
FROM numbered
GROUP BY symbol, spell
